WITH lines AS (
    SELECT *, list_count(list_value(*COLUMNS('^(?:no2|o3|so2|co)_.*'))) AS converted
    FROM ${cleaning/typed_lines}
)
SELECT
    * EXCLUDE (is_complete, converted),
    CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN date_local IS NULL THEN 'bad_date'
        WHEN converted < 16 THEN 'bad_number'
        ELSE 'ok'
    END AS verdict
FROM lines
