SELECT
    message_id,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN timestamp IS NOT NULL THEN 'ok'
        WHEN status IS DISTINCT FROM 'success' THEN 'api_error'
        ELSE 'no_timestamp'
    END AS verdict,
    timestamp,
    CASE WHEN verdict = 'api_error' THEN error END AS error_message
FROM ${streaming/service_answers}
