WITH kept AS (
    SELECT * FROM daily_history
    QUALIFY row_number() OVER (PARTITION BY site_num, date_local ORDER BY no2_mean) = 1
)
SELECT avg(site_mean) AS no2_global_mean
FROM (SELECT avg(no2_mean) AS site_mean FROM kept GROUP BY site_num)
