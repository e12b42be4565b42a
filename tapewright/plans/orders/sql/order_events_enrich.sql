-- uses: order_events_decode
SELECT events.* EXCLUDE (appended_at), order_book_impact
FROM order_events_decode AS events
LEFT JOIN message_types USING (message_type)
