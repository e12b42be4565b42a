SELECT ticker, datetime::DATE AS date, count(*) AS row_count, count(DISTINCT datetime) AS bar_count,
       27 - count(DISTINCT datetime) FILTER (
           datetime::TIME BETWEEN '09:30:00' AND '16:00:00' AND epoch_us(datetime) % 900000000 = 0
       )::INTEGER AS missing_bars
FROM stored_bars
GROUP BY 1, 2
