SELECT
    counter_id, replica_id, seq,
    sum(coalesce(delta, 0)) OVER (PARTITION BY counter_id, replica_id ORDER BY seq)::BIGINT
        AS slot_value
FROM (SELECT DISTINCT * FROM counter_increments)
