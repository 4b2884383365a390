-- The site-days that get a forecast, with what the next day brought.
WITH days AS (
    SELECT state, county, site_num, date_local, max(aqi) AS o3_aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND pollutant = 'o3' AND isfinite(aqi) AND year(date_local) >= 2015
    GROUP BY ALL
),
eves AS (SELECT * REPLACE (date_local - 1 AS date_local) FROM days)
SELECT days.*, eves.o3_aqi AS next_o3_aqi
FROM days LEFT JOIN eves USING (state, county, site_num, date_local)
