WITH kept AS (
    SELECT
        *,
        CASE WHEN wind_speed = 0 THEN 'calm'
            ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_direction + 22) // 45 + 1]
        END AS sector
    FROM observations
    WHERE state IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL AND aqi IS NOT NULL
        AND isfinite(wind_speed) AND wind_speed >= 0 AND wind_direction BETWEEN 0 AND 360
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, city, observed_at ORDER BY received_at DESC, observation_id DESC
    )
)
SELECT
    state, city, sector,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS share,
    avg(aqi) AS avg_aqi,
    max(aqi) AS max_aqi
FROM kept
GROUP BY state, city, sector
