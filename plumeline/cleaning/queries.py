"""Queries that run the cleaning jobs on a data directory, writing to shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.cleaning import jobs
from plumeline.operators.relational import with_row_ids
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import preview, read_history, table_path


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw delivery into the typed 22-column table that every report reads."""
    source = table_path(data_dir, "daily_raw")
    return jobs.clean_delivery(spark, source, new_scratch_path(spark, "clean"))


def clean_daily_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw rows to the clean or quarantine table and return them typed, with verdicts."""
    source = table_path(data_dir, "daily_raw")
    scratch_dir = new_scratch_path(spark, "strict")
    return jobs.clean_delivery_strictly(
        spark, source, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    )


def pollutant_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw delivery to one row per site, day and pollutant."""
    source = table_path(data_dir, "daily_raw")
    return jobs.store_long_table(spark, source, new_scratch_path(spark, "long-table"))


def write_clean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by year and return its control totals."""
    source = table_path(data_dir, "daily_history")
    return jobs.store_by_year(spark, source, new_scratch_path(spark, "by-year"))


def upsert_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw delivery into a copy of the history table and return the result."""
    scratch_dir = new_scratch_path(spark, "delivery")
    jobs.load_history(
        spark, table_path(data_dir, "daily_history"), f"{scratch_dir}/history"
    )
    source = table_path(data_dir, "daily_raw")
    return jobs.merge_delivery(
        spark, source, f"{scratch_dir}/history", f"{scratch_dir}/quarantine"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows from the history table."""
    return preview(read_history(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with a unique 64-bit id on every row."""
    return with_row_ids(read_history(spark, data_dir))
