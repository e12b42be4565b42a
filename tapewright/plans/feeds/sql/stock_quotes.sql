-- uses: feed_us_quotes_normalise
SELECT msg_id, symbol, timestamp_ms, bid_price, ask_price
FROM feed_us_quotes_normalise
WHERE symbol != '' AND timestamp_ms IS NOT NULL AND bid_price > 0 AND bid_price <= ask_price
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY symbol, timestamp_ms)
