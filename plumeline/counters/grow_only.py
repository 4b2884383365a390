"""G-Counter CRDT: a counter has one slot per replica, and only that replica increments it.

A slot's maximum reported value is therefore also its latest, so merging reports by maximum is
idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.ordered import with_running_total
from plumeline.schemas import COUNTER_REPORT_SCHEMA
from plumeline.sources.logs import MergeLog
from plumeline.sources.stores import Store

SLOT_KEY = ("counter_id", "replica_id")
SLOT_STATE_SCHEMA = "counter_id string, replica_id string, slot_value bigint"


def counter_snapshots(increments: DataFrame) -> DataFrame:
    """Deduplicate increments and compute the running total for each slot."""
    deduped = increments.groupBy(*SLOT_KEY, "seq").agg(
        F.coalesce(F.max("delta"), F.lit(0)).alias("delta")
    )
    totals = with_running_total(
        deduped, SLOT_KEY, ["seq"], F.col("delta"), "slot_value", guide=increments
    )
    return totals.drop("delta")


def merge_counters(reports: DataFrame) -> DataFrame:
    """Return each slot's maximum reported value, or null if all its values are null."""
    return reports.groupBy(*SLOT_KEY).agg(F.max("slot_value").alias("slot_value"))


def counter_totals(reports: DataFrame) -> DataFrame:
    """Return each counter's total and its slots sorted by replica. Null slot values become 0."""
    slots = F.sort_array(F.collect_list(F.struct("replica_id", "slot_value")))
    return (
        merge_counters(reports)
        .fillna({"slot_value": 0})
        .groupBy("counter_id")
        .agg(
            F.count("*").alias("replicas"),
            F.sum("slot_value").alias("total"),
            slots["replica_id"].alias("replica_ids"),
            slots["slot_value"].alias("slot_values"),
        )
    )


def counters_converged(reports: DataFrame) -> DataFrame:
    """Check whether all holders of a counter agree on its total, each using only its own reports."""
    holder_slots = reports.groupBy(*SLOT_KEY, "holder_id").agg(
        F.max("slot_value").alias("slot_value")
    )
    totals = holder_slots.groupBy("counter_id", "holder_id").agg(
        F.coalesce(F.sum("slot_value"), F.lit(0)).alias("total")
    )
    return totals.groupBy("counter_id").agg(
        F.count("*").alias("holders"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        (F.min("total") == F.max("total")).alias("converged"),
    )


def slot_table(spark: SparkSession, path: str) -> MergeLog:
    return MergeLog.unpartitioned(spark, path, SLOT_STATE_SCHEMA, merge_counters)


def merge_reports(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Merge a batch of reports into the slot state table and return the full state.

    Only slots in the batch are written. Slot values never decrease, so a batch is safe to retry
    after a failure at any point.
    """
    table = slot_table(spark, state)
    table.add(merge_counters(Store.at(source).read_input(spark, COUNTER_REPORT_SCHEMA)))
    return table.read()
