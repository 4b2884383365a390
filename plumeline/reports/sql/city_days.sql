-- Each city's AQI of a day: the greatest of any pollutant at any of its sites.
SELECT state, city, date_local, max(aqi) AS aqi
FROM ${reports/pollutant_readings}
WHERE state IS NOT NULL AND city IS NOT NULL AND date_local IS NOT NULL AND isfinite(aqi)
GROUP BY ALL
