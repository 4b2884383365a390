-- Every message of the raw topic with its status and the ten fields of a feed record.
WITH texts AS (SELECT message_id, received_at, try(decode(payload)) AS text FROM api_messages),
bodies AS (SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS body FROM texts)
SELECT
    message_id,
    received_at,
    coalesce(json_type(body) = 'OBJECT', false) AS readable,
    CASE WHEN json_type(body, '$.status') = 'VARCHAR'
        THEN body ->> '$.status' END AS status,
    CASE WHEN json_type(body, '$.data.message') = 'VARCHAR'
        THEN body ->> '$.data.message' END AS error,
    CASE WHEN json_type(body, '$.data.city') = 'VARCHAR'
        THEN body ->> '$.data.city' END AS city,
    CASE WHEN json_type(body, '$.data.state') = 'VARCHAR'
        THEN body ->> '$.data.state' END AS state,
    try_cast(regexp_extract(
        body ->> '$.data.current.pollution.ts',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
    ) AS TIMESTAMPTZ) AS timestamp,
    CASE WHEN json_type(body, '$.data.current.pollution.aqius') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.data.current.pollution.aqius' AS INT) END AS aqi,
    CASE WHEN json_type(body, '$.data.current.pollution.mainus') = 'VARCHAR'
        THEN body ->> '$.data.current.pollution.mainus' END AS pollutant,
    CASE WHEN json_type(body, '$.data.current.weather.tp') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.data.current.weather.tp' AS INT) END AS temperature,
    CASE WHEN json_type(body, '$.data.current.weather.pr') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.data.current.weather.pr' AS INT) END AS air_pressure,
    CASE WHEN json_type(body, '$.data.current.weather.hu') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.data.current.weather.hu' AS INT) END AS humidity,
    CASE WHEN json_type(body, '$.data.current.weather.ws') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.data.current.weather.ws' AS DOUBLE) END AS wind_speed,
    CASE WHEN json_type(body, '$.data.current.weather.wd') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.data.current.weather.wd' AS INT) END AS wind_direction
FROM bodies
