WITH days AS (
    SELECT state, city, date_local, max(o3_aqi) AS o3_aqi
    FROM daily_history
    WHERE state IS NOT NULL AND date_local IS NOT NULL AND city <> 'Not in a city'
        AND isfinite(o3_aqi)
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER frame::INT AS days_in_frame,
    avg(o3_aqi) OVER frame AS mean_30d,
    max(o3_aqi) OVER frame AS max_30d,
    stddev_samp(o3_aqi) OVER frame AS stddev_30d
FROM days
WINDOW frame AS (PARTITION BY state, city ORDER BY date_local RANGE INTERVAL 29 DAYS PRECEDING)
