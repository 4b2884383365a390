SELECT
    observation_id,
    [temperature, air_pressure, humidity, wind_speed]::DOUBLE[] AS features,
    aqi::DOUBLE AS label
FROM observations
WHERE aqi IS NOT NULL AND temperature IS NOT NULL AND air_pressure IS NOT NULL
    AND humidity IS NOT NULL AND isfinite(wind_speed)
