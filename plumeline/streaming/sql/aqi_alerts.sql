SELECT * EXCLUDE (message_id, received_at) FROM ${streaming/feed_records} WHERE aqi > 10
