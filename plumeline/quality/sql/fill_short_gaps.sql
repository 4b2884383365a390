WITH measured AS (
    SELECT state, county, site_num, date_local, max(aqi) AS no2_aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND pollutant = 'no2' AND isfinite(aqi)
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_local - lag(date_local) OVER site AS span, lag(no2_aqi) OVER site AS earlier
    FROM measured
    WINDOW site AS (PARTITION BY state, county, site_num ORDER BY date_local)
    QUALIFY span BETWEEN 2 AND 6
)
SELECT *, false AS filled FROM measured
UNION ALL
SELECT
    state, county, site_num, date_local - back::INT,
    (earlier * back + no2_aqi * (span - back)) / span, true
FROM (SELECT *, unnest(range(1, span)) AS back FROM gaps)
