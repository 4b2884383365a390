WITH RECURSIVE sited AS (
    SELECT * FROM daily_history
    WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL
),
sites AS (SELECT state, county, site_num, count(*) AS n FROM sited GROUP BY ALL),
stays AS (SELECT DISTINCT state, county, site_num, address FROM sited WHERE address <> ''),
links AS (
    SELECT state, county, here.site_num AS reached, there.site_num AS next
    FROM stays AS here JOIN stays AS there USING (state, county, address)
),
paths AS (
    SELECT state, county, site_num, site_num AS reached FROM sites
    UNION
    SELECT state, county, site_num, next FROM paths JOIN links USING (state, county, reached)
)
SELECT state, county, site_num, min(reached) AS station_num, count(*) AS station_sites,
    sum(n)::BIGINT AS station_rows
FROM paths
JOIN (SELECT state, county, site_num AS reached, n FROM sites) USING (state, county, reached)
GROUP BY ALL
