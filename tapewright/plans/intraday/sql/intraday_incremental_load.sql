-- uses: fetched_bars
SELECT ticker, date, datetime, open, high, low, close, volume,
       TIMESTAMP '2025-07-01 05:00:00' AS inserted_at
FROM fetched_bars
ANTI JOIN (SELECT ticker, datetime::DATE AS date FROM stored_bars) USING (ticker, date)
WHERE length(ticker) <= 10 AND in_market_hours
QUALIFY rank() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
