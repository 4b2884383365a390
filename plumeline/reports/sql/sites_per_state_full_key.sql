WITH numbers AS (
    SELECT state, count(DISTINCT [county]) AS counties FROM daily_history GROUP BY state, site_num
)
SELECT
    state,
    sum(counties)::BIGINT AS unique_sites,
    count(*) AS site_numbers,
    count(*) FILTER (counties > 1) AS shared_numbers
FROM numbers
GROUP BY state
