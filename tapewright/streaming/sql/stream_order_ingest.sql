-- uses: distinct_order_events
SELECT * FROM distinct_order_events
