-- uses: response_records
SELECT response_id, position, symbol,
       CASE WHEN (record ->> 'datetime') IS NULL THEN TRY(make_timestamp(seconds * 1000000))
            WHEN length(record ->> 'datetime') = 19
            THEN try_strptime(record ->> 'datetime', '%Y-%m-%d %H:%M:%S') END AS datetime,
       open, high, low, close, volume
FROM response_records
WHERE endpoint = 'intraday' AND datetime BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at
