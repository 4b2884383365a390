WITH signs AS (
    SELECT
        state, city, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY state, city ORDER BY received_at) AS resumed_at
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL
),
pauses AS (
    SELECT
        *,
        epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM observations)))
            - epoch_us(silent_from) AS micros
    FROM signs
)
SELECT state, city, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses
WHERE to_microseconds(micros) > INTERVAL 3 HOURS
