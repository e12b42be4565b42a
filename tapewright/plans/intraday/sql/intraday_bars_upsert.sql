-- uses: fetched_bars, current_stored_bars
SELECT ticker, datetime::DATE AS date, datetime, unnest(coalesce(new_bar, old_bar)),
       if(action = 'kept', inserted_at, TIMESTAMP '2025-07-01 05:00:00') AS inserted_at,
       action
FROM (
    SELECT *,
           CASE WHEN old_bar IS NULL THEN 'inserted'
                WHEN new_bar != old_bar THEN 'updated'
                ELSE 'kept' END AS action
    FROM (
        SELECT ticker, datetime, inserted_at, struct_pack(open, high, low, close, volume) AS old_bar
        FROM current_stored_bars
    )
    FULL JOIN (
        SELECT ticker, datetime, struct_pack(open, high, low, close, volume) AS new_bar
        FROM fetched_bars
        WHERE length(ticker) <= 10 AND in_market_hours AND is_newest
    ) USING (ticker, datetime)
)
