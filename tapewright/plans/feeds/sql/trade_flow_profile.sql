-- uses: trade_quote_match
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, epoch_ms(timestamp_ms)) AS period_start,
       count(*) AS trade_count,
       sum(if(side = 'buy', volume, 0))::BIGINT AS buy_volume,
       sum(if(side = 'sell', volume, 0))::BIGINT AS sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
       sum(volume * 20000 * abs(2 * price / (bid_price + ask_price) - 1))
           / sum(volume) FILTER (side IS NOT NULL) AS effective_spread_bps
FROM trade_quote_match
JOIN (SELECT msg_id, volume FROM stock_trades) USING (msg_id)
GROUP BY 1, 2
