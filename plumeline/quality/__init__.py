"""Data quality checks for the measurements and the monitoring network."""
