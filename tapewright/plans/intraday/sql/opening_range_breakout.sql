-- uses: clean_stored_bars
SELECT ticker, date, range_high, range_low,
       coalesce(arg_min(side, datetime), 'none') AS direction,
       min(datetime) FILTER (side IS NOT NULL) AS breakout_time,
       arg_min(close, datetime) FILTER (side IS NOT NULL) AS breakout_close,
       arg_max(close, datetime) AS day_close
FROM (
    SELECT *,
           CASE WHEN hour(datetime) < 10 THEN NULL
                WHEN close > range_high THEN 'up'
                WHEN close < range_low THEN 'down' END AS side
    FROM clean_stored_bars
    JOIN (
        SELECT ticker, date, max(high) AS range_high, min(low) AS range_low
        FROM clean_stored_bars
        WHERE hour(datetime) = 9 AND minute(datetime) >= 30
        GROUP BY 1, 2
    ) USING (ticker, date)
)
GROUP BY 1, 2, 3, 4
