SELECT * FROM observations
WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY state, city, observed_at ORDER BY received_at, observation_id
)
