-- uses: clean_daily_bars
WITH closes AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(ticks, date) AS ticks
    FROM clean_daily_bars
    GROUP BY 1, 2
), candidates AS (
    SELECT held.month,
           formed.ticks / start.ticks - 1 AS momentum,
           held.ticks / formed.ticks - 1 AS outcome,
           row_number() OVER (PARTITION BY held.month ORDER BY momentum, held.symbol) - 1 AS place,
           count(*) OVER (PARTITION BY held.month) AS symbols
    FROM closes AS held
    JOIN closes AS formed
      ON formed.symbol = held.symbol AND formed.month = held.month - INTERVAL 1 MONTH
    JOIN closes AS start
      ON start.symbol = held.symbol AND start.month = held.month - INTERVAL 4 MONTH
)
SELECT month, (5 * place // symbols + 1)::INTEGER AS quintile, count(*) AS symbol_count,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_return
FROM candidates
GROUP BY 1, 2
