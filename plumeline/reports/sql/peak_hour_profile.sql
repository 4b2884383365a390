WITH counted AS (
    SELECT
        state,
        CASE
            WHEN month(date_local) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_local) IN (6, 7, 8) THEN 'Summer'
            WHEN month(date_local) IN (9, 10, 11) THEN 'Fall'
            ELSE 'Winter'
        END AS season,
        pollutant, hour_max, count(*) AS n
    FROM ${reports/pollutant_readings}
    WHERE state IS NOT NULL AND date_local IS NOT NULL
        AND hour_max IN (SELECT range::DOUBLE FROM range(24))
    GROUP BY ALL
)
SELECT
    state, season, pollutant, peak_hour::INT AS peak_hour,
    coalesce(sum(n) FILTER (hour_max = peak_hour), 0)::BIGINT AS peaks,
    peaks / sum(n) AS share
FROM (SELECT *, unnest(range(24)) AS peak_hour FROM counted)
GROUP BY state, season, pollutant, peak_hour
