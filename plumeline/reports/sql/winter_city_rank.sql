WITH days AS (
    SELECT
        year(date_local + 11)::INT AS winter_year, state, county, site_num, city, date_local,
        min(no2_aqi + o3_aqi + so2_aqi + co_aqi) AS combined
    FROM daily_history
    WHERE (strftime(date_local, '%m-%d') >= '12-21' OR strftime(date_local, '%m-%d') <= '03-20')
        AND state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL
        AND city <> 'Not in a city'
        AND isfinite(no2_aqi) AND isfinite(o3_aqi) AND isfinite(so2_aqi) AND isfinite(co_aqi)
    GROUP BY ALL
)
SELECT
    winter_year, state, city, count(*) AS site_days, avg(combined) AS avg_combined_aqi,
    row_number() OVER (PARTITION BY winter_year ORDER BY avg(combined) DESC, state, city)::INT
        AS rank
FROM days
GROUP BY winter_year, state, city
