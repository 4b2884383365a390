-- The clean daily table with one row per pollutant.
SELECT
    state, county, site_num, city, date_local,
    state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL AND date_local IS NOT NULL
        AS has_site_day,
    unnest(['no2', 'o3', 'so2', 'co']) AS pollutant,
    unnest([no2_mean, o3_mean, so2_mean, co_mean]) AS mean,
    unnest([no2_day_max, o3_day_max, so2_day_max, co_day_max]) AS day_max,
    unnest([no2_hour_max, o3_hour_max, so2_hour_max, co_hour_max]) AS hour_max,
    unnest([no2_aqi, o3_aqi, so2_aqi, co_aqi]) AS aqi
FROM daily_history
