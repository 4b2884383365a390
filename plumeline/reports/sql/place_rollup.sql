WITH repeated AS (
    SELECT *, [state, county, site_num] AS site, unnest([0, 1, 2, 3]) AS depth
    FROM daily_history
    WHERE date_local IS NOT NULL
)
SELECT
    year(date_local)::INT AS year,
    ['all', 'state', 'county', 'city'][depth + 1] AS level,
    CASE WHEN depth >= 1 THEN state END AS state,
    CASE WHEN depth >= 2 THEN county END AS county,
    CASE WHEN depth >= 3 THEN city END AS city,
    count(*) AS row_count,
    count(DISTINCT site) FILTER (list_count(site) = 3) AS sites,
    avg(no2_aqi) FILTER (isfinite(no2_aqi)) AS avg_no2_aqi,
    avg(o3_aqi) FILTER (isfinite(o3_aqi)) AS avg_o3_aqi,
    avg(so2_aqi) FILTER (isfinite(so2_aqi)) AS avg_so2_aqi,
    avg(co_aqi) FILTER (isfinite(co_aqi)) AS avg_co_aqi
FROM repeated
GROUP BY ALL
