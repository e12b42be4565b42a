-- uses: order_events_decode
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) AS record_count,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       count(*) - count(decoded) AS undecodable,
       count(message) FILTER (delivery > 1) AS redelivered,
       count(*) FILTER (timestamp < latest) AS out_of_order
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY message ORDER BY appended_at, topic_partition, topic_offset
           ) AS delivery,
           max(timestamp) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS latest
    FROM order_messages
    LEFT JOIN (
        SELECT topic_partition, topic_offset, timestamp, true AS decoded FROM order_events_decode
    ) USING (topic_partition, topic_offset)
)
GROUP BY topic_partition
