WITH days AS (
    SELECT state, county, site_num, date_local, max(aqi) AS aqi
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND pollutant = 'no2' AND isfinite(aqi)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        avg(aqi) OVER (
            PARTITION BY state, county, date_local
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS others
    FROM days
    QUALIFY others IS NOT NULL
)
SELECT
    state, county, site_num,
    count(*) AS shared_days,
    CASE WHEN count(DISTINCT aqi) > 1 AND count(DISTINCT others) > 1
        THEN corr(aqi, others) END AS correlation,
    avg(aqi - others) AS bias,
    avg(abs(aqi - others)) AS mean_difference
FROM compared
GROUP BY ALL
HAVING count(*) >= 30
