-- uses: clean_daily_bars
SELECT symbol, date,
       step - 1 AS return_1,
       close / lag(close, 5) OVER history - 1 AS return_5,
       close / lag(close, 20) OVER history - 1 AS return_20,
       stddev_samp(step - 1) OVER (history ROWS 19 PRECEDING) AS volatility_20,
       coalesce(coalesce(volume, 0) / nullif(greatest(sum(volume) OVER earlier / 20, 0), 0), 1)
           AS volume_ratio,
       (lead(close) OVER history > close)::INTEGER AS next_up
FROM clean_daily_bars
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       earlier AS (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY bar_number > 20
