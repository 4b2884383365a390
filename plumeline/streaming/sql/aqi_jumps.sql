WITH readings AS (
    SELECT state, city, observed_at, max(aqi) AS aqi
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(observed_at) OVER series AS previous_at,
    lag(aqi) OVER series AS previous_aqi,
    aqi - lag(aqi) OVER series AS rise
FROM readings
WINDOW series AS (PARTITION BY state, city ORDER BY observed_at)
QUALIFY rise > 10 AND observed_at <= previous_at + INTERVAL 60 MINUTES
