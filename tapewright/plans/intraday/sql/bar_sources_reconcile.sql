-- uses: clean_stored_bars, current_daily_bars
SELECT ticker, date, symbol, intraday_close, close AS daily_close, intraday_volume,
       volume AS daily_volume, if(volume > 0, intraday_volume / volume, NULL) AS volume_ratio,
       CASE WHEN close IS NULL OR close <= 0 THEN 'no_daily'
            WHEN last_start < TIME '15:45:00' THEN 'cut_short'
            WHEN 1000 * abs(intraday_close - close) > close THEN 'differs'
            ELSE 'agrees' END AS status
FROM (
    SELECT ticker, datetime::DATE AS date, if('.' IN ticker, ticker, ticker || '.US') AS symbol,
           arg_max(close, datetime) AS intraday_close, sum(volume)::BIGINT AS intraday_volume,
           max(datetime::TIME) AS last_start
    FROM clean_stored_bars
    WHERE datetime::TIME >= TIME '09:30:00' AND datetime::TIME < TIME '16:00:00'
    GROUP BY 1, 2, 3
)
LEFT JOIN current_daily_bars USING (symbol, date)
