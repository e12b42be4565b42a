-- uses: crossover_steps
SELECT symbol, fast, slow,
       product(if(held, step, 1)) AS growth,
       count(*) FILTER (held) AS steps_held,
       count(*) FILTER (enters) AS entries,
       arg_max(close, date) / arg_min(close, date) AS buy_hold_growth
FROM crossover_steps
GROUP BY 1, 2, 3
