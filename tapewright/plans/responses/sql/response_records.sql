SELECT response_id, endpoint, fetched_at, position::INTEGER AS position, record,
       if(symbol LIKE '%.%', symbol, symbol || '.' || coalesce(nullif(exchange, ''), 'US'))
           AS symbol,
       TRY_CAST(regexp_extract(record ->> 'timestamp', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS seconds,
       TRY_CAST(regexp_extract(record ->> 'open', '^[-+.\deE]+$') AS DOUBLE) AS open,
       TRY_CAST(regexp_extract(record ->> 'high', '^[-+.\deE]+$') AS DOUBLE) AS high,
       TRY_CAST(regexp_extract(record ->> 'low', '^[-+.\deE]+$') AS DOUBLE) AS low,
       TRY_CAST(regexp_extract(record ->> 'close', '^[-+.\deE]+$') AS DOUBLE) AS close,
       TRY_CAST(regexp_extract(record ->> 'volume', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS volume
FROM (
    SELECT * EXCLUDE (body, records),
           unnest(records) AS record, unnest(range(len(records))) AS position
    FROM (
        SELECT *,
               CASE json_type(TRY_CAST(body AS JSON))
                   WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                   WHEN 'OBJECT' THEN [body::JSON] END AS records
        FROM market_responses
    )
)
WHERE json_type(record) = 'OBJECT'
