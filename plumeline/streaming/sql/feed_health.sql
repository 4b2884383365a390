WITH arrivals AS (
    SELECT
        time_bucket(INTERVAL 60 MINUTES, received_at) AS hour_start,
        coalesce(city, state, pollutant) IS NULL AND observed_at IS NULL
            AND coalesce(aqi, temperature, air_pressure, humidity, wind_speed, wind_direction)
                IS NULL AS is_empty,
        floor((epoch_us(received_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS age
    FROM observations
)
SELECT
    hour_start,
    count(*) AS messages,
    count(*) FILTER (is_empty) AS empty_messages,
    count(*) FILTER (NOT is_empty AND age IS NULL) AS no_timestamp,
    count(*) FILTER (age > 600) AS older_than_10_min,
    count(*) FILTER (age > 3600) AS older_than_1_hour,
    avg(age) AS avg_age_seconds,
    max(age) AS max_age_seconds
FROM arrivals
GROUP BY hour_start
