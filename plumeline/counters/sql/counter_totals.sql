SELECT
    counter_id,
    count(*) AS replicas,
    sum(coalesce(slot_value, 0))::BIGINT AS total,
    list(replica_id ORDER BY replica_id) AS replica_ids,
    list(coalesce(slot_value, 0) ORDER BY replica_id) AS slot_values
FROM ${counters/merge_counters}
GROUP BY counter_id
