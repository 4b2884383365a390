WITH daily_history AS (SELECT * FROM ${cleaning/typed_lines}),
offered AS (
    SELECT DISTINCT
        state, county, site_num, date_local, pollutant,
        CASE WHEN isfinite(mean) THEN mean END AS mean,
        CASE WHEN isfinite(day_max) THEN day_max END AS day_max,
        CASE WHEN isfinite(hour_max) THEN hour_max END AS hour_max,
        CASE WHEN isfinite(aqi) THEN aqi END AS aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day
),
weighed AS (SELECT *, list_count([mean, day_max, hour_max, aqi]) AS fullness FROM offered)
SELECT * EXCLUDE (fullness), count(*) OVER reading AS readings
FROM weighed
WHERE fullness > 0
WINDOW reading AS (PARTITION BY state, county, site_num, date_local, pollutant)
QUALIFY 1 = row_number() OVER (
    reading ORDER BY fullness DESC, aqi DESC, day_max DESC, mean DESC, hour_max DESC
)
