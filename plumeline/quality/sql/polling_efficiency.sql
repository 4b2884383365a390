WITH counted AS (
    SELECT
        state, city,
        count(*) AS messages,
        count(DISTINCT observed_at) AS readings,
        count(DISTINCT (
            observed_at, aqi, pollutant, temperature, air_pressure, humidity, wind_speed,
            wind_direction
        )) AS versions,
        epoch_us(max(observed_at)) - epoch_us(min(observed_at)) AS micros
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    state, city, messages, readings,
    versions - readings AS revisions,
    messages - versions AS resends,
    versions / messages AS useful_share,
    micros / 60000000 / nullif(readings - 1, 0) AS minutes_per_reading
FROM counted
