-- uses: current_daily_bars, eod_bars_load
SELECT symbol, date, unnest(coalesce(new_bar, old_bar)),
       CASE WHEN old_bar IS NULL THEN 'inserted'
            WHEN new_bar IS NOT NULL AND new_bar IS DISTINCT FROM old_bar THEN 'updated'
            ELSE 'kept' END AS action
FROM (
    SELECT symbol, date, struct_pack(open, high, low, close, volume) AS old_bar
    FROM current_daily_bars
)
FULL JOIN (
    SELECT symbol, date,
           {open: open::VARCHAR::DECIMAL(14, 4), high: high::VARCHAR::DECIMAL(14, 4),
            low: low::VARCHAR::DECIMAL(14, 4), close: close::VARCHAR::DECIMAL(14, 4),
            volume: volume} AS new_bar
    FROM eod_bars_load
    JOIN (SELECT response_id, fetched_at FROM market_responses) USING (response_id)
    WHERE close IS NOT NULL
      AND greatest(abs(open), abs(high), abs(low), abs(close)) < 9999999999.99995
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC, position DESC
    )
) USING (symbol, date)
