-- uses: clean_daily_bars
SELECT symbol, date, close, split_ratio,
       close / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close,
       volume * coalesce(product(split_ratio) OVER later, 1) AS adjusted_volume
FROM (
    SELECT *,
           [
               ratio FOR ratio IN [2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]
               IF abs(step * ratio - 1) <= 0.1
           ][1] AS split_ratio
    FROM clean_daily_bars
)
WINDOW later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
