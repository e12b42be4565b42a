-- uses: current_daily_bars
SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date DESC)::INTEGER AS recency,
       open, high, low, close, volume
FROM current_daily_bars
QUALIFY recency <= 5
