SELECT * EXCLUDE (place)
FROM (
    SELECT fetch_id, ticker, place,
           TRY_CAST(
               regexp_extract(time_text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
               AS TIMESTAMP
           ) AS datetime,
           TRY_CAST(bar ->> '1. open' AS DECIMAL(10, 4)) AS open,
           TRY_CAST(bar ->> '2. high' AS DECIMAL(10, 4)) AS high,
           TRY_CAST(bar ->> '3. low' AS DECIMAL(10, 4)) AS low,
           TRY_CAST(bar ->> '4. close' AS DECIMAL(10, 4)) AS close,
           TRY_CAST(regexp_extract(bar ->> '5. volume', '^[-+]?\d+(\.0*)?$') AS INTEGER) AS volume
    FROM (
        SELECT fetch_id, ticker,
               unnest(json_keys(series)) AS time_text,
               unnest(json_extract(series, '$.*')) AS bar,
               unnest(range(len(json_keys(series)))) AS place
        FROM (SELECT *, TRY_CAST(body AS JSON) -> 'Time Series (15min)' AS series
              FROM series_payloads)
    )
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY fetch_id, datetime)
