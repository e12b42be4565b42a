-- uses: stock_trades, stock_quotes
SELECT trade.msg_id, trade.symbol, trade.timestamp_ms, price,
       quote.msg_id AS quote_msg_id, bid_price, ask_price,
       trade.timestamp_ms - quote.timestamp_ms AS quote_age_ms,
       ['sell', 'mid', 'buy'][2 + sign(
           2 * price::DECIMAL(30, 8) - bid_price::DECIMAL(30, 8) - ask_price::DECIMAL(30, 8)
       )] AS side
FROM stock_trades AS trade
ASOF LEFT JOIN stock_quotes AS quote
  ON trade.symbol = quote.symbol AND trade.timestamp_ms >= quote.timestamp_ms
