SELECT
    year(date_local)::INT AS year,
    count(*) AS row_count,
    min(date_local) AS first_date,
    max(date_local) AS last_date,
    count(DISTINCT [state, county, site_num]) AS sites,
    sum(no2_aqi) FILTER (isfinite(no2_aqi)) AS no2_aqi_sum
FROM daily_history
GROUP BY ALL
