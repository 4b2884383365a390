-- The answers that smog regions are made from, if they also have a position, in order of id.
SELECT
    (timestamp AT TIME ZONE 'UTC')::DATE AS observed_on, state, city, aqi, decode(payload) AS text
FROM ${streaming/service_answers} JOIN api_messages USING (message_id)
WHERE state IS NOT NULL AND city IS NOT NULL AND timestamp IS NOT NULL AND aqi > 50
ORDER BY message_id
