-- uses: stock_trades
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at, msg_id) AS number
    FROM stock_trades
), turns AS (
    SELECT msg_id, symbol, number, received_at, price, NULL::DOUBLE AS broken
    FROM numbered
    WHERE number = 1
    UNION ALL
    SELECT later.msg_id, symbol, later.number, later.received_at, later.price,
           if(broken IS NULL, turns.price, NULL)
    FROM turns
    JOIN numbered AS later USING (symbol)
    WHERE later.number > turns.number
      AND CASE WHEN broken IS NOT NULL
               THEN later.received_at >= turns.received_at + INTERVAL 5 MINUTE
               ELSE 20 * abs(later.price::DECIMAL(30, 8) - turns.price::DECIMAL(30, 8))
                    >= turns.price::DECIMAL(30, 8) END
    QUALIFY later.number = min(later.number) OVER (PARTITION BY symbol)
)
SELECT msg_id, symbol, received_at AS halted_at, price, broken AS reference_price,
       if(price > broken, 'up', 'down') AS direction,
       (
           SELECT count(*)
           FROM numbered AS later
           WHERE later.symbol = turns.symbol AND later.number > turns.number
             AND later.received_at < turns.received_at + INTERVAL 5 MINUTE
       ) AS blocked_trades
FROM turns
WHERE broken IS NOT NULL
