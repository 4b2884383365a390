WITH days AS (
    SELECT pollutant, state, county, site_num, city, date_local, min(aqi) AS aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND city <> 'Not in a city' AND isfinite(aqi)
    GROUP BY ALL
),
sites AS (SELECT pollutant, state, county, site_num, city, avg(aqi) AS aqi FROM days GROUP BY ALL)
SELECT
    pollutant,
    row_number() OVER (PARTITION BY pollutant ORDER BY avg(aqi) DESC, state, city)::INT AS rank,
    state, city, count(*) AS sites, avg(aqi) AS avg_aqi
FROM sites
GROUP BY pollutant, state, city
QUALIFY rank <= 5
