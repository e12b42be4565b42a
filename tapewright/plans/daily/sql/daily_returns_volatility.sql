-- uses: clean_daily_bars
SELECT symbol, date, step - 1 AS simple_return, ln(step) AS log_return,
       CASE WHEN bar_number > 20
            THEN stddev_samp(ln(step)) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
       END * sqrt(252) AS volatility_20
FROM clean_daily_bars
