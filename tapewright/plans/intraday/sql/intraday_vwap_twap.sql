-- uses: clean_stored_bars
SELECT ticker, datetime,
       (sum(volume) OVER so_far)::BIGINT AS day_volume,
       sum((high + low + close) / 3 * volume) OVER so_far / nullif(day_volume, 0) AS vwap,
       avg((high + low + close) / 3) OVER so_far AS twap
FROM clean_stored_bars
WINDOW so_far AS (PARTITION BY ticker, date ORDER BY datetime)
