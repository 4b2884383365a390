WITH accepted AS (
    SELECT * FROM ${cleaning/clean_daily}
    WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL
        AND date_local IS NOT NULL
)
SELECT *, 'kept' AS change
FROM daily_history ANTI JOIN accepted USING (state, county, site_num, date_local)
UNION ALL BY NAME
SELECT *, 'updated' AS change
FROM accepted SEMI JOIN daily_history USING (state, county, site_num, date_local)
UNION ALL BY NAME
SELECT *, 'inserted' AS change
FROM accepted ANTI JOIN daily_history USING (state, county, site_num, date_local)
