-- uses: dollar_coin_prices
SELECT * EXCLUDE (received_at, msg_id)
FROM dollar_coin_prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, msg_id DESC) = 1
