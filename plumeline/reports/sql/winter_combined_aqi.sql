WITH kept AS (
    SELECT * FROM daily_history
    WHERE (strftime(date_local, '%m-%d') >= '12-21' OR strftime(date_local, '%m-%d') <= '03-20')
        AND city <> 'Not in a city'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, city, site_num, date_local ORDER BY no2_aqi, o3_aqi, so2_aqi, co_aqi
    )
)
SELECT city, avg(no2_aqi + o3_aqi + so2_aqi + co_aqi) AS avg_combined_aqi_in_winter
FROM kept
GROUP BY city
ORDER BY avg_combined_aqi_in_winter DESC, city
