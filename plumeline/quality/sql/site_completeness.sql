WITH reported AS (
    SELECT DISTINCT state, county, site_num, date_local, 1 AS seen
    FROM daily_history
    WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL
        AND date_local IS NOT NULL
),
lives AS (
    SELECT
        state, county, site_num,
        unnest(generate_series(min(date_local), max(date_local), INTERVAL 1 DAY))::DATE
            AS date_local
    FROM reported
    GROUP BY state, county, site_num
),
calendar AS (
    SELECT
        *, count(seen) OVER (PARTITION BY state, county, site_num ORDER BY date_local) AS stretch
    FROM lives LEFT JOIN reported USING (state, county, site_num, date_local)
),
stretches AS (
    SELECT
        state, county, site_num, year(date_local)::INT AS year, stretch,
        count(*) AS days, count(seen) AS seen
    FROM calendar
    GROUP BY ALL
)
SELECT
    state, county, site_num, year,
    sum(days)::INT AS days_expected,
    sum(seen)::INT AS days_reported,
    sum(seen) / sum(days) AS completeness,
    max(days - seen)::INT AS longest_gap_days
FROM stretches
GROUP BY ALL
