SELECT * FROM ${reports/reading_deviations}
WHERE coalesce(stddev_no2, stddev_o3, stddev_so2, stddev_co) IS NOT NULL
