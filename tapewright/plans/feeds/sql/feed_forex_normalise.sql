-- uses: readable_frames
SELECT msg_id, strftime(utc_time, '%Y-%m-%d %H:%M:%S') AS datetime_str, utc_time AS datetime,
       symbol,
       TRY_CAST(regexp_extract(frame ->> 'a', '^[-+.\deE]+$') AS DOUBLE) AS ask,
       TRY_CAST(regexp_extract(frame ->> 'b', '^[-+.\deE]+$') AS DOUBLE) AS bid,
       TRY_CAST(regexp_extract(frame ->> 'dc', '^[-+.\deE]+$') AS DOUBLE) AS daily_change_pct,
       TRY_CAST(regexp_extract(frame ->> 'dd', '^[-+.\deE]+$') AS DOUBLE) AS daily_diff,
       timestamp_ms
FROM readable_frames
WHERE endpoint = 'forex'
