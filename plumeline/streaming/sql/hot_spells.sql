WITH hot AS (
    SELECT state, city, observed_at, count(*) AS n, max(temperature) AS temperature
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL AND temperature > 30
    GROUP BY ALL
),
breaks AS (
    SELECT
        *,
        observed_at - INTERVAL 90 MINUTES
            > lag(observed_at) OVER (PARTITION BY state, city ORDER BY observed_at) AS starts
    FROM hot
),
spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY state, city ORDER BY observed_at) AS spell
    FROM breaks
)
SELECT
    state, city, min(observed_at) AS first_at, max(observed_at) AS last_at,
    sum(n)::BIGINT AS messages, max(temperature) AS max_temperature
FROM spells
GROUP BY state, city, spell
