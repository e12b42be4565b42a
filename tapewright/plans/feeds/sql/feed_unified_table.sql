-- uses: feed_crypto_normalise, feed_forex_normalise
-- uses: feed_us_trades_normalise, feed_us_quotes_normalise
SELECT msg_id, endpoint, typed.symbol, readable_frames.timestamp_ms, price, quantity,
       daily_change_pct, daily_diff, ask, bid, volume, condition, dark_pool, market_status,
       ask_price, ask_size, bid_price, bid_size,
       array_to_string(
           list_sort(list_distinct([name FOR name IN json_keys(frame) IF name NOT IN renamed])), ','
       ) AS other_fields
FROM (
    SELECT *,
           CASE endpoint WHEN 'crypto' THEN ['s', 'p', 'q', 'dc', 'dd', 't']
                         WHEN 'forex' THEN ['s', 'a', 'b', 'dc', 'dd', 't']
                         WHEN 'us' THEN ['s', 'p', 'v', 'c', 'dp', 'ms', 't']
                         WHEN 'us-quote' THEN ['s', 'ap', 'as', 'bp', 'bs', 't']
                         ELSE ['t'] END AS renamed
    FROM readable_frames
) AS readable_frames
LEFT JOIN (
    FROM feed_crypto_normalise
    UNION ALL BY NAME FROM feed_forex_normalise
    UNION ALL BY NAME FROM feed_us_trades_normalise
    UNION ALL BY NAME FROM feed_us_quotes_normalise
) AS typed USING (msg_id)
