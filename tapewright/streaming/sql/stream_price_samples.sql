-- uses: dollar_coin_prices
SELECT date_trunc('second', received_at) AS sample_start, * EXCLUDE (received_at, msg_id)
FROM dollar_coin_prices
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, sample_start ORDER BY received_at DESC, msg_id DESC
)
