SELECT seq, 'Event(' || time_ms::VARCHAR || ', ' || some_data || ')' AS line FROM event_feed
