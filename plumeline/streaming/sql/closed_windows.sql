-- Each state's mean AQI in the ten-minute windows of `records` that have closed.
SELECT
    time_bucket(INTERVAL 10 MINUTES, timestamp) AS window_start,
    time_bucket(INTERVAL 10 MINUTES, timestamp) + INTERVAL 10 MINUTES AS window_end,
    state,
    avg(aqi) AS avg_aqi
FROM records
WHERE window_end <= (SELECT max(timestamp) FROM records) - INTERVAL 10 MINUTES
GROUP BY ALL
