SELECT * REPLACE (datetime::DATE AS date)
FROM stored_bars
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, datetime
    ORDER BY inserted_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC
)
