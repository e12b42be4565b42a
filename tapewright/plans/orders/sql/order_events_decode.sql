SELECT topic_partition, topic_offset, appended_at,
       event ->> 'message_type' AS message_type,
       event ->> 'tracking_number' AS tracking_number,
       try_strptime(
           regexp_extract(event ->> 'timestamp', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}$'),
           '%Y-%m-%d %H:%M:%S.%g'
       ) AS timestamp,
       event ->> 'order_reference_number' AS order_reference_number,
       event ->> 'buy_sell_indicator' AS buy_sell_indicator,
       event ->> 'stock' AS stock,
       TRY_CAST(regexp_extract(event -> 'shares', '^-?\d+(\.0*)?$') AS INTEGER) AS shares,
       TRY_CAST(regexp_extract(event -> 'price', '^[-+.\deE]+$') AS DOUBLE) AS price,
       TRY_CAST(regexp_extract(event -> 'attribution', '^-?\d+(\.0*)?$') AS INTEGER) AS attribution
FROM (SELECT *, TRY_CAST(message AS JSON) AS event FROM order_messages)
WHERE json_type(event) = 'OBJECT'
