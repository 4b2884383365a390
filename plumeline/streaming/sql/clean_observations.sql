SELECT * EXCLUDE (message_id, received_at, readable, status, error)
FROM ${streaming/service_answers}
