WITH kept AS (
    SELECT * FROM daily_history
    WHERE city <> 'Not in a city'
    QUALIFY row_number() OVER (PARTITION BY site_num, date_local ORDER BY city, o3_aqi) = 1
)
SELECT city, avg(site_mean) AS o3_aqi
FROM (SELECT city, avg(o3_aqi) AS site_mean FROM kept GROUP BY site_num, city)
GROUP BY city
ORDER BY o3_aqi DESC, city
LIMIT 5
