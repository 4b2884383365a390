WITH placed AS (
    SELECT
        state, aqi,
        time_bucket(INTERVAL 10 MINUTES, observed_at) - to_minutes(unnest(range(0, 60, 10)))
            AS window_start
    FROM observations
    WHERE observed_at IS NOT NULL AND aqi IS NOT NULL
)
SELECT
    window_start, window_start + INTERVAL 60 MINUTES AS window_end, state,
    count(*) AS messages, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM placed
GROUP BY ALL
