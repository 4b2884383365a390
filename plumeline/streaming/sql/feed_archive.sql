SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS observed_on FROM ${streaming/feed_records}
