SELECT 'sites_per_state' AS report, 1 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/sites_per_state})
UNION ALL
SELECT 'global_mean' AS report, 2 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/global_mean})
UNION ALL
SELECT 'top_cities' AS report, 3 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/top_cities})
UNION ALL
SELECT 'state_avg_aqi' AS report, 4 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/state_avg_aqi})
UNION ALL
SELECT 'winter_combined_aqi' AS report, 5 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/winter_combined_aqi})
UNION ALL
SELECT 'monthly_peak_trend' AS report, 6 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/monthly_peak_trend})
UNION ALL
SELECT 'peak_hour_by_county' AS report, 7 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/peak_hour_by_county})
UNION ALL
SELECT 'city_volatility_rank' AS report, 8 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/city_volatility_rank})
UNION ALL
SELECT 'state_trend' AS report, 9 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/state_trend})
UNION ALL
SELECT 'seasonal_rank' AS report, 10 AS report_no, count(*) AS row_count,
    coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ${reports/seasonal_rank})
