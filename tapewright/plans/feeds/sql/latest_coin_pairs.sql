-- uses: feed_crypto_normalise
SELECT split_part(symbol, '-', 1) AS base, split_part(symbol, '-', 2) AS quoted_in, price
FROM feed_crypto_normalise
WHERE timestamp_ms IS NOT NULL AND price > 0
  AND regexp_full_match(symbol, '[^-]+-[^-]+') AND base != quoted_in
QUALIFY 1 = row_number() OVER (
    PARTITION BY least(base, quoted_in), greatest(base, quoted_in)
    ORDER BY timestamp_ms DESC, msg_id DESC
)
