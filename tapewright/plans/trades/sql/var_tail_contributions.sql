-- uses: clean_trades
SELECT portfolio_id,
       coalesce(sum(pnl) FILTER (place <= tail_size), 0) AS tail_pnl,
       coalesce(sum(pnl) FILTER (place = tail_size), 0) AS var_day_pnl,
       tail_pnl::DOUBLE / max(tail_size) AS shortfall_part
FROM clean_trades
JOIN (
    SELECT business_day,
           row_number() OVER (ORDER BY coalesce(sum(pnl), 0), business_day) AS place,
           count(*) OVER () // 20 + 1 AS tail_size
    FROM clean_trades
    WHERE business_day IS NOT NULL
    GROUP BY business_day
) USING (business_day)
GROUP BY portfolio_id
