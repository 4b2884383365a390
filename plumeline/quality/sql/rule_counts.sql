SELECT
    state, pollutant,
    count(*) AS row_count,
    count(*) FILTER (
        (isfinite(mean) AND isfinite(day_max) AND isfinite(hour_max) AND isfinite(aqi)) IS NOT TRUE
    ) AS not_finite,
    count(*) FILTER (
        (isfinite(mean) AND mean < 0)
        OR (isfinite(day_max) AND day_max < 0)
        OR (isfinite(aqi) AND aqi < 0)
    ) AS negative,
    count(*) FILTER (isfinite(mean) AND isfinite(day_max) AND mean > day_max) AS mean_above_max,
    count(*) FILTER (
        isfinite(hour_max) AND (hour_max < 0 OR hour_max > 23 OR hour_max <> floor(hour_max))
    ) AS bad_hour
FROM ${reports/pollutant_readings}
GROUP BY ALL
