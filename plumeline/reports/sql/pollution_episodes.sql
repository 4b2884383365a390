WITH unhealthy AS (
    SELECT
        *, date_local - row_number() OVER (PARTITION BY state, city ORDER BY date_local)::INT AS run
    FROM ${reports/city_days}
    WHERE city <> 'Not in a city' AND aqi > 100
)
SELECT
    state, city,
    min(date_local) AS start_date,
    max(date_local) AS end_date,
    count(*)::INT AS episode_days,
    max(aqi) AS peak_aqi,
    first(date_local ORDER BY aqi DESC, date_local) AS peak_date
FROM unhealthy
GROUP BY state, city, run
HAVING count(*) >= 2
