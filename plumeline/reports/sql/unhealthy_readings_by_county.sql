WITH no2 AS (
    SELECT county, count(*) AS no2_unhealthy_rows, max(no2_aqi) AS no2_worst_aqi
    FROM daily_history WHERE isfinite(no2_aqi) AND no2_aqi > 100 GROUP BY county
),
o3 AS (
    SELECT county, count(*) AS o3_unhealthy_rows, max(o3_aqi) AS o3_worst_aqi
    FROM daily_history WHERE isfinite(o3_aqi) AND o3_aqi > 100 GROUP BY county
),
so2 AS (
    SELECT county, count(*) AS so2_unhealthy_rows, max(so2_aqi) AS so2_worst_aqi
    FROM daily_history WHERE isfinite(so2_aqi) AND so2_aqi > 100 GROUP BY county
),
co AS (
    SELECT county, count(*) AS co_unhealthy_rows, max(co_aqi) AS co_worst_aqi
    FROM daily_history WHERE isfinite(co_aqi) AND co_aqi > 100 GROUP BY county
)
SELECT *
FROM no2 FULL JOIN o3 USING (county) FULL JOIN so2 USING (county) FULL JOIN co USING (county)
