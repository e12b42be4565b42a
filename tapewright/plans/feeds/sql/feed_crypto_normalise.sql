-- uses: readable_frames
SELECT msg_id, strftime(utc_time, '%Y-%m-%d %H:%M:%S') AS datetime_str, utc_time AS datetime,
       symbol,
       TRY_CAST(regexp_extract(frame ->> 'p', '^[-+.\deE]+$') AS DOUBLE) AS price,
       TRY_CAST(regexp_extract(frame ->> 'q', '^[-+.\deE]+$') AS DOUBLE) AS quantity,
       TRY_CAST(regexp_extract(frame ->> 'dc', '^[-+.\deE]+$') AS DOUBLE) AS daily_change_pct,
       TRY_CAST(regexp_extract(frame ->> 'dd', '^[-+.\deE]+$') AS DOUBLE) AS daily_diff,
       timestamp_ms
FROM readable_frames
WHERE endpoint = 'crypto'
