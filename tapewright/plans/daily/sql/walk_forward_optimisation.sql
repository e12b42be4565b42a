-- uses: crossover_steps
WITH quarters AS (
    SELECT symbol, date_trunc('quarter', date)::DATE AS quarter, fast, slow,
           product(if(held, step, 1)) AS growth
    FROM crossover_steps
    GROUP BY 1, 2, 3, 4
)
SELECT symbol, test.quarter, fast, slow,
       product(train.growth) AS train_growth, test.growth AS test_growth
FROM quarters AS test
JOIN quarters AS train USING (symbol, fast, slow)
WHERE train.quarter < test.quarter AND train.quarter >= test.quarter - INTERVAL 1 YEAR
GROUP BY symbol, test.quarter, fast, slow, test.growth
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, test.quarter ORDER BY round(train_growth, 8) DESC, fast, slow
)
