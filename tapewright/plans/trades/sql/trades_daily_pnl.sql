-- uses: clean_trades
SELECT *,
       sum(if(business_date IS NULL, NULL, total_pnl)) OVER (ORDER BY business_date NULLS FIRST)
           AS cumulative_pnl
FROM (
    SELECT business_day AS business_date, count(*) AS row_count,
           count(DISTINCT trade_id) AS trade_count, coalesce(sum(pnl), 0) AS total_pnl
    FROM clean_trades
    GROUP BY 1
)
