-- uses: feed_us_trades_normalise
SELECT msg_id, received_at, symbol, timestamp_ms, price, volume, dark_pool
FROM feed_us_trades_normalise
JOIN feed_messages USING (msg_id)
WHERE symbol != '' AND timestamp_ms IS NOT NULL AND price > 0 AND volume > 0
