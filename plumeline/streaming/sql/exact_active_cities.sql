-- The figures that the hourly city sketches estimate.
SELECT
    time_bucket(INTERVAL 60 MINUTES, observed_at) AS hour_start,
    count(*) AS messages,
    count(DISTINCT (state, city)) AS cities,
    count(DISTINCT (state, city)) FILTER (aqi > 100) AS unhealthy_cities
FROM observations
WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
