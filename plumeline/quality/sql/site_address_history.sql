WITH days AS (
    SELECT state, county, site_num, date_local, min(address) AS address
    FROM daily_history
    WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL
        AND date_local IS NOT NULL AND address IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY state, county, site_num ORDER BY date_local)
            - row_number() OVER (PARTITION BY state, county, site_num, address ORDER BY date_local)
            AS run
    FROM days
)
SELECT
    state, county, site_num,
    row_number() OVER site::INT AS version,
    address,
    min(date_local) AS valid_from,
    lead(min(date_local)) OVER site AS valid_to,
    count(*)::INT AS days_reported
FROM runs
GROUP BY state, county, site_num, address, run
WINDOW site AS (PARTITION BY state, county, site_num ORDER BY min(date_local))
