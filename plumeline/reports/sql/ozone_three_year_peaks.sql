WITH days AS (
    SELECT state, county, site_num, year(date_local)::INT AS year, date_local, max(day_max) AS peak
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND pollutant = 'o3' AND isfinite(day_max)
    GROUP BY ALL
),
years AS (
    SELECT state, county, site_num, year, count(*) OVER site_year::INT AS days_measured, peak
    FROM days
    WINDOW site_year AS (PARTITION BY state, county, site_num, year)
    QUALIFY row_number() OVER (site_year ORDER BY peak DESC) = 4
)
SELECT
    state, county, site_num, year, days_measured, peak AS fourth_highest,
    CASE WHEN lag(year, 2) OVER site = year - 2
        THEN (peak + lag(peak) OVER site + lag(peak, 2) OVER site) / 3 END AS three_year_mean
FROM years
WINDOW site AS (PARTITION BY state, county, site_num ORDER BY year)
