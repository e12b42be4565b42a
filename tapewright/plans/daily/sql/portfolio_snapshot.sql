-- uses: clean_daily_bars, delayed_quotes_load
SELECT symbol, shares, last_close,
       if(quoted_at IS NULL, last_close, quoted) AS mark, quoted_at,
       shares * mark AS value,
       shares * (mark - last_close) AS pnl_since_close
FROM (
    SELECT symbol, 1000 / arg_min(close, date) AS shares,
           arg_max(close, date)::DOUBLE AS last_close, max(date) AS last_date
    FROM clean_daily_bars
    GROUP BY symbol
)
LEFT JOIN (
    SELECT code, close AS quoted, datetime AS quoted_at
    FROM delayed_quotes_load
    WHERE close > 0 AND datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code ORDER BY timestamp DESC, response_id DESC, position DESC
    )
) ON code = symbol AND quoted_at >= last_date
