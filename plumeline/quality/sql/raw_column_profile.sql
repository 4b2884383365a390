WITH lines AS (
    SELECT
        COLUMNS('_(mean|1st_max_value|1st_max_hour|aqi)$'),
        list_sum([
            (coalesce(text, '') = '')::INT
            FOR text IN list_value(*COLUMNS('_(mean|1st_max_value|1st_max_hour|aqi)$'))
        ]) AS gaps
    FROM daily_raw
),
cells AS (
    SELECT
        column_name, gaps,
        coalesce(text, '') = '' AS is_missing,
        try_cast(regexp_extract(
            text, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*$', 1
        ) AS DOUBLE) AS number
    FROM lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (gaps))))
)
SELECT
    column_name,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (isfinite(number)) AS finite,
    count(*) FILTER (NOT isfinite(number)) AS non_finite,
    count(*) FILTER (NOT is_missing AND number IS NULL) AS unreadable,
    count(*) FILTER (is_missing AND gaps = 1) AS sole_missing,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY column_name
