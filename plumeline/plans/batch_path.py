"""Batch report pipelines: full rebuilds from incoming files and incremental refreshes by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.cleaning.daily import clean_daily
from plumeline.cleaning.deliveries import HistoryTable
from plumeline.cleaning.jobs import clean_delivery, read_delivery
from plumeline.reports.history import monthly_peak_trend, aggregate_state_site_days
from plumeline.schemas import POLLUTANTS
from plumeline.sources.datasets import read_clean
from plumeline.sources.landing import FILES_PER_BATCH, land_files
from plumeline.sources.stores import Store
from plumeline.sources.tables import PartitionedTable

_MONTHLY_PEAKS_SCHEMA = ", ".join(
    [
        "year int",
        "month int",
        *(f"{p}_day_max double" for p in POLLUTANTS),
        "delivery string",
    ]
)


def files_to_state_report(
    spark: SparkSession,
    drop: str,
    lake: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV files, rebuild the clean table, and publish each state's mean AQIs.

    `lake` contains the folders `raw`, `landing-log` and `clean`. Ingestion resumes from its log and
    later stages overwrite their output, so the job is safe to rerun if interrupted at any stage.
    """
    land_files(spark, drop, f"{lake}/raw", f"{lake}/landing-log", files_per_batch)
    clean_df = clean_delivery(spark, f"{lake}/raw", f"{lake}/clean")
    return Store.at(output).replace(aggregate_state_site_days(clean_df))


def store_monthly_peaks(spark: SparkSession, source: str, report: str) -> None:
    """Build the monthly peak report from a full clean table and store it for incremental refresh."""
    peaks_df = monthly_peak_trend(read_clean(spark, source))
    _peaks_table(spark, report).replace(
        peaks_df.withColumn("delivery", F.lit(None).cast("string"))
    )


def refresh_monthly_peaks(
    spark: SparkSession,
    source: str,
    history: str,
    quarantine: str,
    report: str,
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge a raw delivery into the history and recompute only the affected report months.

    Returns the full stored report, with `refreshed` flagging the months this delivery updated. A
    delivery is identified by `delivery_id`, which defaults to a fingerprint of its rows.
    """
    history_table = HistoryTable(spark, history)
    peaks_table = _peaks_table(spark, report)
    delivery_df = clean_daily(read_delivery(spark, source))
    merge_result = history_table.merge(delivery_df, Store.at(quarantine), delivery_id)
    updates_df = monthly_peak_trend(history_table.read(merge_result.months))
    peaks_table.upsert(
        updates_df.withColumn("delivery", F.lit(merge_result.delivery)),
        ["year", "month"],
    )
    is_refreshed = F.col("delivery").eqNullSafe(merge_result.delivery)
    return peaks_table.read().withColumn("refreshed", is_refreshed).drop("delivery")


def _peaks_table(spark: SparkSession, path: str) -> PartitionedTable:
    decade = F.col("year") - F.col("year") % 10
    return PartitionedTable(spark, path, _MONTHLY_PEAKS_SCHEMA, "decade", decade)
