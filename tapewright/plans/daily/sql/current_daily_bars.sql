SELECT * EXCLUDE (bar_id)
FROM daily_bars
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, date)
