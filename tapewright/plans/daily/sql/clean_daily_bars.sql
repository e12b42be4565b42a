-- uses: current_daily_bars
SELECT *,
       row_number() OVER history AS bar_number,
       (close * 10000)::BIGINT AS ticks,
       ticks / lag(ticks) OVER history AS step
FROM current_daily_bars
WHERE close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY date)
