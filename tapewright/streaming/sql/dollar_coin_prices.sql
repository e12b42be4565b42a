-- uses: readable_frames
SELECT symbol,
       TRY_CAST(frame ->> 'p' AS DECIMAL(38, 2))::DOUBLE AS price,
       timestamp_ms,
       strftime(utc_time, '%Y-%m-%d %H:%M:%S') AS datetime,
       received_at,
       msg_id
FROM readable_frames
WHERE endpoint = 'crypto' AND symbol LIKE '%-USD' AND timestamp_ms IS NOT NULL AND price IS NOT NULL
