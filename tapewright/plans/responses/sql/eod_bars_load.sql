-- uses: response_records
SELECT response_id, position, symbol,
       CASE WHEN (record ->> 'date') IS NULL THEN TRY(make_timestamp(seconds * 1000000))::DATE
            ELSE TRY_CAST(regexp_extract(record ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE)
       END AS date,
       open, high, low, close, volume
FROM response_records
WHERE endpoint = 'eod' AND date BETWEEN '2025-01-01' AND '2026-01-31'
