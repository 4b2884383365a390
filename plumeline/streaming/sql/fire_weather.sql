WITH readings AS (
    SELECT * FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL
),
wind AS (
    SELECT state, city, observed_at AS wind_at, max(wind_speed) AS wind_speed
    FROM readings WHERE isfinite(wind_speed) AND wind_speed > 15 GROUP BY ALL
),
dry AS (
    SELECT state, city, observed_at AS dry_at, min(humidity) AS humidity
    FROM readings WHERE humidity < 30 GROUP BY ALL
)
SELECT wind.*, dry_at, humidity
FROM wind LEFT JOIN dry
    ON wind.state = dry.state AND wind.city = dry.city
    AND dry_at BETWEEN wind_at - INTERVAL 3 HOURS AND wind_at + INTERVAL 3 HOURS
