SELECT endpoint, routing_key, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS message_count,
       max(silence_us) FILTER (silence_us > 120000000) // 1000 AS silence_before_ms
FROM (
    SELECT *,
           count(*) FILTER (silence_us > 120000000)
               OVER (PARTITION BY endpoint, routing_key ORDER BY received_at) AS session
    FROM (
        SELECT endpoint, routing_key, received_at,
               epoch_us(received_at) - lag(epoch_us(received_at))
                   OVER (PARTITION BY endpoint, routing_key ORDER BY received_at) AS silence_us
        FROM feed_messages
        WHERE routing_key IS NOT NULL
    )
)
GROUP BY endpoint, routing_key, session
