SELECT
    state, county, site_num, pollutant,
    count(*) AS n_rows,
    min(date_local) AS first_date,
    max(date_local) AS last_date,
    CASE WHEN count(DISTINCT date_local) > 1
        THEN regr_slope(aqi, date_local - DATE '2010-01-01') END AS slope
FROM ${reports/pollutant_readings}
WHERE has_site_day AND isfinite(aqi)
GROUP BY ALL
HAVING count(*) >= 2
