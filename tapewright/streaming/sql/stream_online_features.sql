-- uses: stock_trades
SELECT symbol, date_trunc('minute', epoch_ms(timestamp_ms)) - to_minutes(age) AS period_start,
       count(*) AS trade_count,
       sum(volume)::BIGINT AS volume,
       sum(price * volume) / sum(volume) AS vwap,
       (max(price) - min(price)) / vwap AS price_range,
       coalesce(sum(volume) FILTER (dark_pool), 0) / sum(volume) AS dark_share,
       max(volume) AS max_trade
FROM (SELECT *, unnest(range(5)) AS age FROM stock_trades)
GROUP BY 1, 2
