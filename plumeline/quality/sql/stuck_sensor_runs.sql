WITH days AS (
    SELECT * FROM ${reports/pollutant_readings}
    WHERE has_site_day AND pollutant = 'no2' AND isfinite(mean) AND isfinite(day_max)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, county, site_num, date_local ORDER BY mean, day_max
    )
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY state, county, site_num ORDER BY date_local)
            - row_number() OVER (
                PARTITION BY state, county, site_num, mean, day_max ORDER BY date_local
            ) AS run
    FROM days
)
SELECT
    state, county, site_num,
    min(date_local) AS first_date, max(date_local) AS last_date, count(*)::INT AS run_days,
    mean AS no2_mean, day_max AS no2_day_max
FROM runs
GROUP BY state, county, site_num, mean, day_max, run
HAVING count(*) >= 5
