WITH pairs AS (
    SELECT
        state,
        unnest(['no2', 'no2', 'no2', 'o3', 'o3', 'so2']) AS pollutant_a,
        unnest(['o3', 'so2', 'co', 'so2', 'co', 'co']) AS pollutant_b,
        unnest([no2_mean, no2_mean, no2_mean, o3_mean, o3_mean, so2_mean]) AS a,
        unnest([o3_mean, so2_mean, co_mean, so2_mean, co_mean, co_mean]) AS b
    FROM daily_history
    WHERE state IS NOT NULL
),
measured AS (
    SELECT
        state, pollutant_a, pollutant_b, count(*) AS n,
        CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
    FROM pairs
    WHERE isfinite(a) AND isfinite(b)
    GROUP BY ALL
)
SELECT state, pollutant_a, pollutant_b, coalesce(n, 0) AS n_rows, correlation
FROM (SELECT DISTINCT state, pollutant_a, pollutant_b FROM pairs)
LEFT JOIN measured USING (state, pollutant_a, pollutant_b)
