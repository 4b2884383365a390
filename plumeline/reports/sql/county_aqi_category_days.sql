WITH days AS (
    SELECT * FROM ${reports/pollutant_readings}
    WHERE state IS NOT NULL AND county IS NOT NULL AND date_local IS NOT NULL AND isfinite(aqi)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, county, date_local
        ORDER BY aqi DESC, list_position(['no2', 'o3', 'so2', 'co'], pollutant)
    )
)
SELECT
    state, county, year(date_local)::INT AS year,
    count(*)::INT AS days_measured,
    max(aqi) AS max_aqi,
    count(*) FILTER (aqi <= 50)::INT AS good_days,
    count(*) FILTER (aqi > 50 AND aqi <= 100)::INT AS moderate_days,
    count(*) FILTER (aqi > 100 AND aqi <= 150)::INT AS sensitive_days,
    count(*) FILTER (aqi > 150 AND aqi <= 200)::INT AS unhealthy_days,
    count(*) FILTER (aqi > 200)::INT AS very_unhealthy_days,
    count(*) FILTER (pollutant = 'no2')::INT AS no2_days,
    count(*) FILTER (pollutant = 'o3')::INT AS o3_days,
    count(*) FILTER (pollutant = 'so2')::INT AS so2_days,
    count(*) FILTER (pollutant = 'co')::INT AS co_days
FROM days
GROUP BY ALL
