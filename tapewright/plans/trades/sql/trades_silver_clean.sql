-- uses: clean_trades
SELECT trade_id, portfolio_id,
       strftime(business_time, '%Y-%m-%d %H:%M:%S') AS business_ts,
       strftime(business_time, '%Y-%m-%d') AS business_date,
       pnl::DOUBLE AS pnl,
       '2025-07-01 05:00:00' AS processed_at
FROM clean_trades
