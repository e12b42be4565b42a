-- uses: feed_forex_normalise
WITH last_quotes AS (
    SELECT date_trunc('minute', datetime) AS minute_start,
           symbol[1:3] AS base, symbol[4:6] AS quoted_in, bid, ask
    FROM feed_forex_normalise
    WHERE datetime IS NOT NULL AND bid > 0 AND bid <= ask
      AND regexp_full_match(symbol, '[A-Z]{6}') AND base != quoted_in
    QUALIFY 1 = row_number() OVER (
        PARTITION BY minute_start, symbol ORDER BY timestamp_ms DESC, msg_id DESC
    )
), rates AS (
    SELECT minute_start, source, target, max(rate) AS rate
    FROM (
        SELECT minute_start, base AS source, quoted_in AS target, bid AS rate FROM last_quotes
        UNION ALL
        SELECT minute_start, quoted_in, base, 1 / ask FROM last_quotes
    )
    GROUP BY 1, 2, 3
)
SELECT a.minute_start, a.source AS currency_1, b.source AS currency_2, c.source AS currency_3,
       a.rate * b.rate * c.rate AS gain_factor
FROM rates AS a
JOIN rates AS b ON b.minute_start = a.minute_start AND b.source = a.target
JOIN rates AS c ON c.minute_start = a.minute_start AND c.source = b.target AND c.target = a.source
WHERE a.source < least(b.source, c.source) AND round(gain_factor, 9) > 1
