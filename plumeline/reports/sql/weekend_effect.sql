WITH days AS (
    SELECT state, county, site_num, pollutant, date_local, max(aqi) AS aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND isfinite(aqi)
    GROUP BY ALL
),
weeks AS (
    SELECT
        state, pollutant,
        avg(aqi) FILTER (isodow(date_local) <= 5) AS workdays,
        avg(aqi) FILTER (isodow(date_local) >= 6) AS weekend
    FROM days
    GROUP BY state, county, site_num, pollutant, date_trunc('week', date_local)
)
SELECT
    state, pollutant,
    count(*) AS site_weeks,
    avg(workdays) AS workday_aqi,
    avg(weekend) AS weekend_aqi,
    100 * (avg(weekend) - avg(workdays)) / nullif(avg(workdays), 0) AS change_pct
FROM weeks
WHERE workdays IS NOT NULL AND weekend IS NOT NULL
GROUP BY ALL
