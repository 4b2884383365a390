WITH views AS (
    SELECT counter_id, holder_id, replica_id, coalesce(max(slot_value), 0) AS seen
    FROM counter_states
    GROUP BY ALL
),
totals AS (SELECT counter_id, holder_id, sum(seen)::BIGINT AS total FROM views GROUP BY ALL)
SELECT
    counter_id, count(*) AS holders, min(total) AS min_total, max(total) AS max_total,
    count(DISTINCT total) = 1 AS converged
FROM totals
GROUP BY counter_id
