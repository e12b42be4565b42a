-- uses: clean_stored_bars
WITH examples AS (
    SELECT ticker, datetime, volume,
           ln(volume + 1e0) AS y,
           lag(y) OVER (PARTITION BY ticker, date ORDER BY datetime) AS x1,
           avg(y) OVER (
               PARTITION BY ticker, datetime::TIME ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS x2,
           dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC) <= 3 AS is_test
    FROM clean_stored_bars
    QUALIFY x1 IS NOT NULL AND x2 IS NOT NULL
), models AS (
    SELECT ticker, avg(y) AS mean_y, avg(x1) AS mean_x1, avg(x2) AS mean_x2,
           var_pop(x1) + 1 / count(*) AS v1,
           var_pop(x2) + 1 / count(*) AS v2,
           covar_pop(x1, x2) AS shared,
           (v2 * covar_pop(x1, y) - shared * covar_pop(x2, y)) / (v1 * v2 - shared * shared) AS b,
           (covar_pop(x2, y) - shared * b) / v2 AS c
    FROM examples
    WHERE NOT is_test
    GROUP BY ticker
    HAVING count(*) >= 30
)
SELECT ticker, datetime, volume,
       mean_y + b * (x1 - mean_x1) + c * (x2 - mean_x2) AS predicted_log_volume
FROM examples
JOIN models USING (ticker)
WHERE is_test
