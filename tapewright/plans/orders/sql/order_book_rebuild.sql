-- uses: distinct_order_events
WITH named AS (
    SELECT *
    FROM distinct_order_events
    WHERE COLUMNS(['stock', 'order_reference_number', 'timestamp', 'tracking_number']) IS NOT NULL
), bases AS (
    SELECT stock, order_reference_number, buy_sell_indicator AS side, price,
           shares AS stated_shares, timestamp AS since
    FROM named
    WHERE message_type IN ('A', 'F', 'U') AND side IN ('B', 'S') AND shares > 0 AND price > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stock, order_reference_number
        ORDER BY timestamp DESC, tracking_number DESC, shares DESC, price DESC, side DESC
    )
)
SELECT stock, order_reference_number, side, bases.price,
       stated_shares - sum(if(message_type IN ('E', 'C', 'X') AND shares > 0, shares, 0))::BIGINT
           AS open_shares,
       since
FROM bases
JOIN named USING (stock, order_reference_number)
WHERE timestamp >= since
GROUP BY stock, order_reference_number, side, bases.price, stated_shares, since
HAVING count(*) FILTER (message_type = 'D') = 0 AND open_shares > 0
