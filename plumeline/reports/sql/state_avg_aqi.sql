SELECT * EXCLUDE (site_days) FROM ${reports/state_site_days} ORDER BY state
