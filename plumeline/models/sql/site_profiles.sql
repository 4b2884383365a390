-- The sites that are clustered, with their mean AQIs.
WITH sites AS (
    SELECT
        state, county, site_num,
        avg(no2_aqi) FILTER (isfinite(no2_aqi)) AS avg_no2_aqi,
        avg(o3_aqi) FILTER (isfinite(o3_aqi)) AS avg_o3_aqi,
        avg(so2_aqi) FILTER (isfinite(so2_aqi)) AS avg_so2_aqi,
        avg(co_aqi) FILTER (isfinite(co_aqi)) AS avg_co_aqi
    FROM daily_history
    GROUP BY ALL
)
SELECT * FROM sites WHERE COLUMNS(*) IS NOT NULL
