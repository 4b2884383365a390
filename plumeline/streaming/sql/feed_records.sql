-- Every message of the clean topic with its ten fields.
WITH texts AS (SELECT message_id, received_at, try(decode(payload)) AS text FROM feed_messages),
bodies AS (SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS body FROM texts)
SELECT
    message_id,
    received_at,
    CASE WHEN json_type(body, '$.city') = 'VARCHAR'
        THEN body ->> '$.city' END AS city,
    CASE WHEN json_type(body, '$.state') = 'VARCHAR'
        THEN body ->> '$.state' END AS state,
    try_cast(regexp_extract(
        body ->> '$.timestamp',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
    ) AS TIMESTAMPTZ) AS timestamp,
    CASE WHEN json_type(body, '$.aqi') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.aqi' AS INT) END AS aqi,
    CASE WHEN json_type(body, '$.pollutant') = 'VARCHAR'
        THEN body ->> '$.pollutant' END AS pollutant,
    CASE WHEN json_type(body, '$.temperature') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.temperature' AS INT) END AS temperature,
    CASE WHEN json_type(body, '$.air_pressure') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.air_pressure' AS INT) END AS air_pressure,
    CASE WHEN json_type(body, '$.humidity') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.humidity' AS INT) END AS humidity,
    CASE WHEN json_type(body, '$.wind_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.wind_speed' AS DOUBLE) END AS wind_speed,
    CASE WHEN json_type(body, '$.wind_direction') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.wind_direction' AS INT) END AS wind_direction
FROM bodies
