SELECT state, count(*) AS unique_sites
FROM (SELECT DISTINCT state, site_num FROM daily_history)
GROUP BY state
ORDER BY state
