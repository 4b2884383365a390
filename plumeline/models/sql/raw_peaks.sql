-- Every finite daily peak of the raw delivery, with its AQI if that is finite.
WITH daily_history AS ${cleaning/typed_lines}
SELECT
    state, county, site_num, date_local, pollutant, day_max,
    CASE WHEN isfinite(aqi) THEN aqi END AS aqi
FROM ${reports/pollutant_readings}
WHERE isfinite(day_max)
