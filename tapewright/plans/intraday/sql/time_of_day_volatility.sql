-- uses: clean_stored_bars
SELECT ticker, strftime(datetime, '%H:%M') AS time_of_day, count(*) AS bar_count,
       stddev_samp(ln(close / open)) AS volatility,
       avg((high - low) / open) AS mean_range,
       avg(volume) AS mean_volume
FROM clean_stored_bars
GROUP BY 1, 2
