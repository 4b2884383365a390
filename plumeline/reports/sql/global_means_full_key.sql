WITH days AS (
    SELECT pollutant, state, county, site_num, date_local, min(mean) AS value
    FROM ${reports/pollutant_readings}
    WHERE has_site_day AND isfinite(mean)
    GROUP BY ALL
),
sites AS (SELECT pollutant, state, county, site_num, avg(value) AS value FROM days GROUP BY ALL)
SELECT
    name AS pollutant,
    (SELECT count(*) FROM sites WHERE pollutant = name) AS sites,
    (SELECT count(*) FROM days WHERE pollutant = name) AS site_days,
    (SELECT avg(value) FROM sites WHERE pollutant = name) AS global_mean,
    (SELECT avg(value) FROM days WHERE pollutant = name) AS pooled_mean
FROM unnest(['no2', 'o3', 'so2', 'co']) AS pollutants (name)
