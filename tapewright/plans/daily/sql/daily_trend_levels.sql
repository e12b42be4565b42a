-- uses: clean_daily_bars
SELECT symbol, date, close,
       if(bar_number >= 20, avg(close) OVER (history ROWS 19 PRECEDING), NULL) AS sma_20,
       if(bar_number >= 50, avg(close) OVER (history ROWS 49 PRECEDING), NULL) AS sma_50,
       if(bar_number >= 200, avg(close) OVER (history ROWS 199 PRECEDING), NULL) AS sma_200,
       if(bar_number > 20, min(coalesce(low, close)) OVER recent, NULL) AS support,
       if(bar_number > 20, max(coalesce(high, close)) OVER recent, NULL) AS resistance,
       CASE WHEN bar_number <= 20 THEN NULL
            WHEN close > resistance THEN 'up'
            WHEN close < support THEN 'down'
            ELSE 'none' END AS breakout
FROM clean_daily_bars
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       recent AS (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
