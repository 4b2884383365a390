"""Entry points that run quality checks on a data folder, writing to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.quality import coverage, drift, feed, readings, stations
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import read_history, read_table, table_path


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure for missing and unparseable values."""
    return readings.raw_column_profile(read_table(spark, data_dir, "daily_raw"))


def one_per_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per site and day, with total and distinct row counts."""
    return readings.one_per_site_day(read_history(spark, data_dir))


def measure_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations by state and pollutant, and write the invalid rows for review."""
    source = table_path(data_dir, "daily_history")
    return readings.check_measures(spark, source, new_scratch_path(spark, "review"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that repeated the same NO2 values for at least five reporting days."""
    return readings.stuck_sensor_runs(read_history(spark, data_dir))


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness and the longest outage per site and year."""
    return coverage.site_completeness(read_history(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily NO2 AQI, interpolated across gaps of up to five days."""
    return coverage.fill_short_gaps(read_history(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each polled or observed location as `reporting`, `silent` or `unlisted`."""
    locations = read_table(spark, data_dir, "poll_locations")
    return coverage.location_coverage(
        locations, read_table(spark, data_dir, "observations")
    )


def site_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each site's NO2 AQI is predicted by the other sites in its county."""
    return coverage.site_redundancy(read_history(spark, data_dir))


def polling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's messages that were new readings, revisions or duplicates."""
    return feed.polling_efficiency(read_table(spark, data_dir, "observations"))


def late_message_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages the window job would drop, per state and watermark delay."""
    return feed.late_message_losses(read_table(spark, data_dir, "observations"))


def site_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each site's addresses with their validity periods."""
    source = table_path(data_dir, "daily_history")
    return stations.store_address_history(
        spark, source, new_scratch_path(spark, "sites")
    )


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site numbers into physical stations by shared addresses."""
    return stations.site_identity_groups(read_history(spark, data_dir))


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors whose NO2 readings drift from comparable sites, and estimate the onset."""
    return drift.drifting_sensors(read_history(spark, data_dir))
