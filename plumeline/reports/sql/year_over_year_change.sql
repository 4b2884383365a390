WITH months AS (
    SELECT
        state, pollutant, year(date_local)::INT AS year, month(date_local)::INT AS month,
        avg(aqi) AS avg_aqi
    FROM ${reports/pollutant_readings}
    WHERE state IS NOT NULL AND date_local IS NOT NULL AND isfinite(aqi)
    GROUP BY ALL
),
shifted AS (SELECT state, pollutant, year + 1 AS year, month, avg_aqi AS previous FROM months)
SELECT
    state, pollutant, year, month, avg_aqi,
    previous AS previous_avg_aqi,
    avg_aqi - previous AS change,
    100 * (avg_aqi - previous) / nullif(previous, 0) AS change_pct
FROM months LEFT JOIN shifted USING (state, pollutant, year, month)
