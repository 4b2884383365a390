-- The groups of values whose percentiles are estimated.
SELECT state, year(date_local) AS year, pollutant, list(aqi) AS aqis
FROM ${reports/pollutant_readings}
WHERE state IS NOT NULL AND date_local IS NOT NULL AND isfinite(aqi)
GROUP BY ALL
