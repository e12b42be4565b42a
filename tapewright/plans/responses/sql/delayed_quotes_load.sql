-- uses: response_records
SELECT response_id, position, record ->> 'code' AS code,
       strftime(datetime, '%Y-%m-%d %H:%M:%S')
           || if(seconds - epoch(datetime) = 4 * 3600, ' EDT', ' EST') AS datetime_str,
       datetime, seconds AS timestamp, open, high, low, close, volume,
       TRY_CAST(regexp_extract(record ->> 'previousClose', '^[-+.\deE]+$') AS DOUBLE)
           AS previous_close,
       TRY_CAST(regexp_extract(record ->> 'change', '^[-+.\deE]+$') AS DOUBLE) AS change,
       TRY_CAST(regexp_extract(record ->> 'change_p', '^[-+.\deE]+$') AS DOUBLE) AS change_p
FROM (
    SELECT *, TRY(to_timestamp(seconds) AT TIME ZONE 'America/New_York') AS datetime
    FROM response_records
    WHERE endpoint = 'real-time'
)
