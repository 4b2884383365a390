SELECT counter_id, replica_id, max(slot_value) AS slot_value FROM counter_states GROUP BY ALL
