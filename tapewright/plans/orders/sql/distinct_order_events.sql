-- uses: order_events_enrich
SELECT DISTINCT * EXCLUDE (topic_partition, topic_offset)
FROM order_events_enrich
