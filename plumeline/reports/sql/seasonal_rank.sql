WITH seasons AS (
    SELECT
        year(date_local)::INT AS year,
        CASE
            WHEN month(date_local) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_local) IN (6, 7, 8) THEN 'Summer'
            WHEN month(date_local) IN (9, 10, 11) THEN 'Fall'
            ELSE 'Winter'
        END AS season,
        avg(no2_aqi) AS avg_no2_aqi,
        avg(o3_aqi) AS avg_o3_aqi,
        avg(so2_aqi) AS avg_so2_aqi,
        avg(co_aqi) AS avg_co_aqi
    FROM daily_history
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY season ORDER BY avg_no2_aqi DESC, year)::INT AS rank_no2,
    row_number() OVER (PARTITION BY season ORDER BY avg_o3_aqi DESC, year)::INT AS rank_o3,
    row_number() OVER (PARTITION BY season ORDER BY avg_so2_aqi DESC, year)::INT AS rank_so2,
    row_number() OVER (PARTITION BY season ORDER BY avg_co_aqi DESC, year)::INT AS rank_co
FROM seasons
