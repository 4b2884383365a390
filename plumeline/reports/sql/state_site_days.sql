WITH kept AS (
    SELECT * FROM daily_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_num, date_local ORDER BY state, no2_aqi, o3_aqi, so2_aqi, co_aqi
    )
)
SELECT
    state,
    count(*) AS site_days,
    avg(no2_aqi) AS avg_no2_aqi,
    avg(o3_aqi) AS avg_o3_aqi,
    avg(so2_aqi) AS avg_so2_aqi,
    avg(co_aqi) AS avg_co_aqi
FROM kept
GROUP BY state
