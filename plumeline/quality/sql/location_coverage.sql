WITH mentions AS (
    SELECT state, city, location_id FROM poll_locations
    UNION ALL BY NAME
    SELECT state, city, observation_id, observed_at FROM observations
)
SELECT
    state, city,
    CASE
        WHEN count(observation_id) = 0 THEN 'silent'
        WHEN count(location_id) = 0 THEN 'unlisted'
        ELSE 'reporting'
    END AS status,
    count(location_id) AS times_listed,
    count(observation_id) AS messages,
    count(DISTINCT observed_at) AS readings,
    max(observed_at) AS last_observed_at
FROM mentions
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city
