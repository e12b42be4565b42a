-- uses: clean_trades
SELECT row_number() OVER (ORDER BY total_pnl, trade_id)::INTEGER AS loss_rank, *
FROM (
    SELECT trade_id, coalesce(sum(pnl), 0) AS total_pnl, count(*) AS row_count,
           count(DISTINCT portfolio_id) AS portfolio_count, max(business_day) AS last_date
    FROM clean_trades
    WHERE trade_id IS NOT NULL
    GROUP BY trade_id
)
QUALIFY loss_rank <= 100
