WITH records AS ${streaming/service_answers},
stored AS (
    SELECT 'aqi' AS route, state, aqi::DOUBLE AS value FROM records WHERE aqi > 10
    UNION ALL
    SELECT 'heat', state, temperature FROM records WHERE temperature > 30
    UNION ALL
    SELECT 'low_humidity', state, humidity FROM records WHERE humidity < 30
    UNION ALL
    SELECT 'strong_wind', state, wind_speed FROM records WHERE wind_speed > 15
    UNION ALL
    SELECT 'window', state, avg_aqi FROM ${streaming/closed_windows}
)
SELECT route, state, count(*) AS row_count, sum(value) AS value_sum FROM stored GROUP BY ALL
