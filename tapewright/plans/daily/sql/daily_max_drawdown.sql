-- uses: clean_daily_bars
WITH falls AS (
    SELECT symbol, date, ticks,
           max(ticks) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           ticks / peak - 1 AS drawdown
    FROM clean_daily_bars
), troughs AS (
    SELECT symbol, date AS trough_date, peak AS lost_peak
    FROM falls
    WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, date) = 1
)
SELECT symbol, min(drawdown) AS max_drawdown,
       max(date) FILTER (date <= trough_date AND ticks = lost_peak) AS peak_date,
       trough_date,
       min(date) FILTER (date > trough_date AND ticks >= lost_peak) AS recovery_date,
       arg_max(drawdown, date) AS current_drawdown
FROM falls
LEFT JOIN troughs USING (symbol)
GROUP BY symbol, trough_date
