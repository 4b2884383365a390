"""Queries that run the counter jobs on a data directory, writing to shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.counters import grow_only
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import read_table, table_path


def counter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total per counter and replica."""
    return grow_only.counter_snapshots(
        read_table(spark, data_dir, "counter_increments")
    )


def merge_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all reports and return the stored value of every slot."""
    source = table_path(data_dir, "counter_states")
    return grow_only.merge_reports(
        spark, source, new_scratch_path(spark, "counter-slots")
    )


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's total and its slots sorted by replica."""
    return grow_only.counter_totals(read_table(spark, data_dir, "counter_states"))


def counters_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all holders of each counter agree on its total."""
    return grow_only.counters_converged(read_table(spark, data_dir, "counter_states"))
