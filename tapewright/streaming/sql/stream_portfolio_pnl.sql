-- uses: clean_trades
SELECT portfolio_id, business_day AS business_date, count(*) AS row_count,
       coalesce(sum(pnl), 0) AS total_pnl, min(pnl)::DECIMAL(38, 2) AS worst_pnl
FROM clean_trades
GROUP BY 1, 2
