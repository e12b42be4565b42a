-- uses: clean_stored_bars
WITH RECURSIVE numbered AS (
    SELECT ticker, date, datetime, close,
           row_number() OVER in_day AS number,
           lead(datetime) OVER in_day IS NULL AS is_last,
           close > lag(high) OVER in_day AND NOT is_last AS may_buy
    FROM clean_stored_bars
    WINDOW in_day AS (PARTITION BY ticker, date ORDER BY datetime)
), walk AS (
    SELECT ticker, date, number, datetime, close,
           NULL::STRUCT(since TIMESTAMP, price DECIMAL(10, 4), peak DECIMAL(10, 4)) AS held,
           NULL::VARCHAR AS exit_reason
    FROM numbered
    WHERE number = 1
    UNION ALL
    SELECT bar.ticker, bar.date, bar.number, bar.datetime, bar.close,
           CASE WHEN held IS NOT NULL AND exit_reason IS NULL
                THEN {since: held.since, price: held.price, peak: greatest(held.peak, bar.close)}
                WHEN may_buy THEN {since: bar.datetime, price: bar.close, peak: bar.close} END,
           CASE WHEN held IS NULL OR exit_reason IS NOT NULL THEN NULL
                WHEN bar.close * 100 <= held.peak * 99 THEN 'stop'
                WHEN is_last THEN 'day_end' END
    FROM walk
    JOIN numbered AS bar
      ON bar.ticker = walk.ticker AND bar.date = walk.date AND bar.number = walk.number + 1
)
SELECT ticker, held.since AS entry_time, datetime AS exit_time, held.price AS entry_price,
       close AS exit_price, close - held.price AS pnl, exit_reason
FROM walk
WHERE exit_reason IS NOT NULL
