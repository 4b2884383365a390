WITH baselines AS (
    SELECT
        state, city, month(date_local) AS month,
        list(aqi ORDER BY aqi)[(19 * count(*) + 19) // 20] AS baseline_aqi,
        count(*)::INT AS history_days
    FROM ${reports/city_days}
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT observation_id, state, city, observed_at, aqi, baseline_aqi, history_days
FROM (SELECT *, month(observed_at AT TIME ZONE 'UTC') AS month FROM observations)
JOIN baselines USING (state, city, month)
WHERE aqi > baseline_aqi
