SELECT msg_id, endpoint, received_at, frame,
       frame ->> 's' AS symbol,
       TRY_CAST(regexp_extract(frame ->> 't', '^[-+]?\d+(\.0*)?$') AS BIGINT) AS timestamp_ms,
       TRY(epoch_ms(timestamp_ms)) AS utc_time,
       utc_time AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS new_york_time
FROM (SELECT *, TRY_CAST(payload AS JSON) AS frame FROM feed_messages)
WHERE json_type(frame) = 'OBJECT'
