-- uses: distinct_order_events
SELECT stock, timestamp::DATE AS date, order_book_impact,
       count(*) AS event_count,
       count(DISTINCT order_reference_number) AS order_count,
       sum(if(buy_sell_indicator = 'B' AND shares > 0, shares, 0))::BIGINT AS buy_shares,
       sum(if(buy_sell_indicator = 'S' AND shares > 0, shares, 0))::BIGINT AS sell_shares,
       sum(shares * price) FILTER (shares > 0 AND price > 0)
           / sum(shares) FILTER (shares > 0 AND price > 0) AS mean_price,
       event_count / sum(event_count) OVER (PARTITION BY stock, date) AS event_share
FROM distinct_order_events
WHERE stock IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
