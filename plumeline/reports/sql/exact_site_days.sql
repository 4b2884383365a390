-- The figures that the site-day sketches estimate.
SELECT
    state,
    year(date_local) AS year,
    count(*) AS row_count,
    count(DISTINCT (state, county, site_num, date_local)) AS site_days
FROM daily_history
WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL AND date_local IS NOT NULL
GROUP BY ROLLUP (state, year)
