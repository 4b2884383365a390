-- The readings that trends are fitted to, with `x` as the days since the origin.
SELECT
    *,
    date_local - DATE '2010-01-01' AS x,
    month(date_local) AS month,
    date_trunc('month', date_local)::DATE AS month_start
FROM ${reports/pollutant_readings}
WHERE state IS NOT NULL AND date_local IS NOT NULL AND isfinite(aqi)
