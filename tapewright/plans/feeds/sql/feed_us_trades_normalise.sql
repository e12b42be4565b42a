-- uses: readable_frames
SELECT msg_id, strftime(new_york_time, '%Y-%m-%d %H:%M:%S') AS datetime_str,
       new_york_time AS datetime, symbol,
       TRY_CAST(regexp_extract(frame ->> 'p', '^[-+.\deE]+$') AS DOUBLE) AS price,
       TRY_CAST(regexp_extract(frame ->> 'v', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS volume,
       TRY_CAST(regexp_extract(frame -> 'c', '^\[[-\d,"]*\]$') AS INTEGER[]) AS condition,
       TRY_CAST(regexp_extract(frame -> 'dp', '^(true|false)$') AS BOOLEAN) AS dark_pool,
       frame ->> 'ms' AS market_status,
       timestamp_ms
FROM readable_frames
WHERE endpoint = 'us'
