SELECT state, city, count(*) AS alerts, sum(count(*)) OVER ()::BIGINT AS total_alerts
FROM observations
WHERE state IS NOT NULL AND city IS NOT NULL
    AND (temperature > 30 OR humidity < 30 OR (isfinite(wind_speed) AND wind_speed > 15))
GROUP BY state, city
QUALIFY 100 * alerts >= total_alerts
