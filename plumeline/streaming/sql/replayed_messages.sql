SELECT
    observation_id,
    NULL::VARCHAR AS message_key,
    '{' || concat_ws(
        ',',
        '"city":' || to_json(city),
        '"state":' || to_json(state),
        '"timestamp":' || strftime(observed_at AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%gZ"'),
        '"aqi":' || aqi,
        '"pollutant":' || to_json(pollutant),
        '"temperature":' || temperature,
        '"air_pressure":' || air_pressure,
        '"humidity":' || humidity,
        '"wind_speed":' || CASE
            WHEN isnan(wind_speed) THEN '"NaN"'
            WHEN isinf(wind_speed) THEN if(wind_speed > 0, '"Infinity"', '"-Infinity"')
            ELSE wind_speed::VARCHAR
        END,
        '"wind_direction":' || wind_direction
    ) || '}' AS message_value
FROM observations
