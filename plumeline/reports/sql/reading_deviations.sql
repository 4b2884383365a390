-- Every reading with the deviation of each AQI over its city's last 30 readings.
SELECT
    city, date_local, state, county, site_num, no2_aqi, o3_aqi, so2_aqi, co_aqi,
    CASE
        WHEN count(no2_aqi) OVER frame < 2 THEN NULL
        WHEN bool_or(NOT isfinite(no2_aqi)) OVER frame THEN 'NaN'::DOUBLE
        ELSE stddev_samp(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) OVER frame
    END AS stddev_no2,
    CASE
        WHEN count(o3_aqi) OVER frame < 2 THEN NULL
        WHEN bool_or(NOT isfinite(o3_aqi)) OVER frame THEN 'NaN'::DOUBLE
        ELSE stddev_samp(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) OVER frame
    END AS stddev_o3,
    CASE
        WHEN count(so2_aqi) OVER frame < 2 THEN NULL
        WHEN bool_or(NOT isfinite(so2_aqi)) OVER frame THEN 'NaN'::DOUBLE
        ELSE stddev_samp(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) OVER frame
    END AS stddev_so2,
    CASE
        WHEN count(co_aqi) OVER frame < 2 THEN NULL
        WHEN bool_or(NOT isfinite(co_aqi)) OVER frame THEN 'NaN'::DOUBLE
        ELSE stddev_samp(CASE WHEN isfinite(co_aqi) THEN co_aqi END) OVER frame
    END AS stddev_co
FROM daily_history
WINDOW frame AS (
    PARTITION BY city
    ORDER BY date_local, state, county, site_num, no2_aqi, o3_aqi, so2_aqi, co_aqi
    ROWS 29 PRECEDING
)
