-- uses: readable_frames
SELECT msg_id, strftime(new_york_time, '%Y-%m-%d %H:%M:%S') AS datetime_str,
       new_york_time AS datetime, symbol,
       TRY_CAST(regexp_extract(frame ->> 'ap', '^[-+.\deE]+$') AS DOUBLE) AS ask_price,
       TRY_CAST(regexp_extract(frame ->> 'as', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS ask_size,
       TRY_CAST(regexp_extract(frame ->> 'bp', '^[-+.\deE]+$') AS DOUBLE) AS bid_price,
       TRY_CAST(regexp_extract(frame ->> 'bs', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS bid_size,
       timestamp_ms
FROM readable_frames
WHERE endpoint = 'us-quote'
