SELECT * EXCLUDE (n), sum(n) OVER site_day::BIGINT AS copies, count(*) OVER site_day AS versions
FROM (SELECT *, count(*) AS n FROM daily_history GROUP BY ALL)
WINDOW site_day AS (PARTITION BY state, county, site_num, date_local)
QUALIFY 1 = row_number() OVER (
    site_day ORDER BY address, city,
    no2_mean, no2_day_max, no2_hour_max, no2_aqi,
    o3_mean, o3_day_max, o3_hour_max, o3_aqi,
    so2_mean, so2_day_max, so2_hour_max, so2_aqi,
    co_mean, co_day_max, co_hour_max, co_aqi
)
