WITH arrivals AS (
    SELECT
        state,
        time_bucket(INTERVAL 10 MINUTES, observed_at) + INTERVAL 10 MINUTES AS window_end,
        max(observed_at) OVER (
            ORDER BY time_bucket(INTERVAL 5 MINUTES, received_at)
            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen
    FROM observations
    WHERE observed_at IS NOT NULL
)
SELECT
    state, delay_minutes,
    count(*) AS messages,
    count(*) FILTER (window_end <= seen - to_minutes(delay_minutes)) AS dropped,
    dropped / messages AS dropped_share
FROM (SELECT *, unnest([10, 30, 60, 180, 1440]) AS delay_minutes FROM arrivals)
GROUP BY state, delay_minutes
