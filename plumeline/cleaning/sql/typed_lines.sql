-- Every raw line in the types of the clean table, and whether it delivers all 16 measures.
WITH renamed AS (
    SELECT
        site_num, address, state, county, city, date_local,
        no2_mean, no2_1st_max_value AS no2_day_max, no2_1st_max_hour AS no2_hour_max, no2_aqi,
        o3_mean, o3_1st_max_value AS o3_day_max, o3_1st_max_hour AS o3_hour_max, o3_aqi,
        so2_mean, so2_1st_max_value AS so2_day_max, so2_1st_max_hour AS so2_hour_max, so2_aqi,
        co_mean, co_1st_max_value AS co_day_max, co_1st_max_hour AS co_hour_max, co_aqi
    FROM daily_raw
)
SELECT
    nullif(COLUMNS('^(site_num|address|state|county|city)$'), '') AS "\0",
    CASE WHEN regexp_full_match(date_local, '\d{4}-\d\d-\d\d') AND date_local >= '0001'
        THEN try_cast(date_local AS DATE) END AS date_local,
    try_cast(regexp_extract(
        COLUMNS('^(?:no2|o3|so2|co)_.*'),
        '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*$', 1
    ) AS DOUBLE) AS "\0",
    list_bool_and([
        coalesce(text, '') <> '' FOR text IN list_value(*COLUMNS('^(?:no2|o3|so2|co)_.*'))
    ]) AS is_complete
FROM renamed
