-- uses: series_payload_explode
SELECT bars.*, fetched_at, datetime::DATE AS date,
       datetime::TIME BETWEEN '09:30:00' AND '16:00:00' AS in_market_hours,
       1 = row_number() OVER (
           PARTITION BY bars.ticker, datetime ORDER BY fetched_at DESC, fetch_id DESC
       ) AS is_newest
FROM series_payload_explode AS bars
JOIN series_payloads USING (fetch_id)
