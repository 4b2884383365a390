"""Entry points that run the pipelines on a data folder, writing to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.cleaning.jobs import load_history
from plumeline.plans import batch_path, live_path
from plumeline.plans.report_suite import run_reports
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import table_path
from plumeline.streaming.running import await_all


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports and return the row and null counts of each."""
    source = table_path(data_dir, "daily_history")
    work_dir = new_scratch_path(spark, "reports")
    return run_reports(spark, source, f"{work_dir}/results", f"{work_dir}/progress")


def refresh_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly peak report from the history, then refresh it with the raw delivery."""
    clean_path = table_path(data_dir, "daily_history")
    raw_path = table_path(data_dir, "daily_raw")
    work_dir = new_scratch_path(spark, "monthly-peaks")
    history_path = f"{work_dir}/history"
    report_path = f"{work_dir}/report"
    load_history(spark, clean_path, history_path)
    batch_path.store_monthly_peaks(spark, clean_path, report_path)
    return batch_path.refresh_monthly_peaks(
        spark, raw_path, history_path, f"{work_dir}/quarantine", report_path
    )


def live_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API responses through the five routes and summarize their output by state."""
    source = table_path(data_dir, "api_messages")
    work_dir = new_scratch_path(spark, "live")
    topic = f"{work_dir}/clean"
    output = f"{work_dir}/routes"
    checkpoint = f"{work_dir}/checkpoints"
    await_all(
        live_path.start_live_path(spark, source, topic, output, checkpoint).values()
    )
    return live_path.summarize_routes(spark, output)
