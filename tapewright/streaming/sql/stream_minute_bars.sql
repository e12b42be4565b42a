-- uses: stock_trades
SELECT symbol, date_trunc('minute', epoch_ms(timestamp_ms)) AS minute_start,
       first(price ORDER BY timestamp_ms, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp_ms, price) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS trade_count,
       sum(price * volume) / sum(volume) AS vwap
FROM (
    SELECT DISTINCT symbol, timestamp_ms, price, volume
    FROM stock_trades
    WHERE received_at <= epoch_ms(timestamp_ms) + INTERVAL 10 MINUTE
)
GROUP BY 1, 2
