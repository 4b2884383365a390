-- The observations whose leading pollutant is predicted.
SELECT * FROM observations
WHERE observed_at >= '2025-07-02T00:00:00Z' AND pollutant IN ('p1', 'p2')
    AND isfinite(wind_speed + temperature + air_pressure + humidity)
