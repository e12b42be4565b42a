-- uses: order_book_rebuild
SELECT stock, side, (row_number() OVER best_first)::INTEGER AS level, price,
       count(*) AS order_count,
       sum(open_shares)::BIGINT AS shares,
       (sum(sum(open_shares)) OVER best_first)::BIGINT AS cumulative_shares
FROM order_book_rebuild
GROUP BY stock, side, price
WINDOW best_first AS (PARTITION BY stock, side ORDER BY if(side = 'B', -price, price))
QUALIFY level <= 5
