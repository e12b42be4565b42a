-- uses: stock_quotes
WITH lives AS (
    SELECT symbol, timestamp_ms AS since,
           least(lead(since) OVER (PARTITION BY symbol ORDER BY since), since + 60000) AS until,
           ask_price - bid_price AS spread,
           20000 * spread / (ask_price + bid_price) AS bps
    FROM stock_quotes
), pieces AS (
    SELECT *, least(until, period + 300000) - greatest(since, period) AS life
    FROM (
        SELECT *, unnest(range(floor(since / 300000)::BIGINT * 300000, until, 300000)) AS period
        FROM lives
    )
)
SELECT symbol, epoch_ms(period) AS period_start, sum(life)::BIGINT AS covered_ms,
       count(*) FILTER (since >= period) AS quote_count,
       sum(life * spread) / sum(life) AS mean_spread,
       sum(life * bps) / sum(life) AS mean_spread_bps
FROM pieces
GROUP BY 1, 2
