WITH days AS (
    SELECT
        state, county, site_num, date_local, pollutant, month(date_local) AS month, max(aqi) AS aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND isfinite(aqi)
    GROUP BY ALL
),
usual AS (
    SELECT
        state, county, site_num, pollutant, month,
        list(aqi ORDER BY aqi)[(count(*) + 3) // 4] AS q1,
        list(aqi ORDER BY aqi)[(3 * count(*) + 3) // 4] AS q3
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT state, county, site_num, date_local, pollutant, aqi, q1, q3
FROM days JOIN usual USING (state, county, site_num, pollutant, month)
WHERE aqi > q3 + 3 * (q3 - q1)
