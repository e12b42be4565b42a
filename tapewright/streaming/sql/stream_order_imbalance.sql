-- uses: distinct_order_events
SELECT stock, time_bucket(INTERVAL 5 MINUTE, timestamp) AS period_start,
       count(*) AS event_count,
       sum(if(message_type IN ('A', 'F') AND buy_sell_indicator = 'B', shares, 0))::BIGINT
           AS buy_shares,
       sum(if(message_type IN ('A', 'F') AND buy_sell_indicator = 'S', shares, 0))::BIGINT
           AS sell_shares,
       sum(if(message_type IN ('D', 'X'), shares, 0))::BIGINT AS cancelled_shares,
       sum(if(message_type IN ('E', 'C', 'P', 'Q'), shares, 0))::BIGINT AS executed_shares,
       (buy_shares - sell_shares) / nullif(buy_shares + sell_shares, 0) AS imbalance
FROM distinct_order_events
WHERE stock IS NOT NULL AND timestamp IS NOT NULL AND shares > 0
GROUP BY 1, 2
