WITH cities AS (
    SELECT
        city,
        avg(stddev_no2) FILTER (isfinite(stddev_no2)) AS avg_stddev_no2,
        avg(stddev_o3) FILTER (isfinite(stddev_o3)) AS avg_stddev_o3,
        avg(stddev_so2) FILTER (isfinite(stddev_so2)) AS avg_stddev_so2,
        avg(stddev_co) FILTER (isfinite(stddev_co)) AS avg_stddev_co
    FROM ${reports/reading_deviations}
    GROUP BY city
    HAVING count(coalesce(no2_aqi, o3_aqi, so2_aqi, co_aqi)) > 0
)
SELECT
    *,
    row_number() OVER (ORDER BY avg_stddev_no2 DESC, city)::INT AS rank_no2,
    row_number() OVER (ORDER BY avg_stddev_o3 DESC, city)::INT AS rank_o3,
    row_number() OVER (ORDER BY avg_stddev_so2 DESC, city)::INT AS rank_so2,
    row_number() OVER (ORDER BY avg_stddev_co DESC, city)::INT AS rank_co
FROM cities
