WITH hours AS (
    SELECT
        time_bucket(INTERVAL 60 MINUTES, observed_at) AS hour_start, state, city,
        count(*) AS messages, sum(aqi) / count(*) AS avg_aqi
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY avg_aqi DESC, state, city)::INT AS rank,
    state, city, messages, avg_aqi
FROM hours
QUALIFY rank <= 5
