-- uses: clean_stored_bars
SELECT ticker, date_trunc('hour', datetime) AS hour_start,
       arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM clean_stored_bars
GROUP BY 1, 2
