-- uses: clean_trades
SELECT portfolio_id, business_day AS business_date, coalesce(sum(pnl), 0) AS day_pnl
FROM clean_trades
WHERE portfolio_id IS NOT NULL AND business_day IS NOT NULL
GROUP BY 1, 2
