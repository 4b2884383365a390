"""Partitioned storage for the clean table, with upserts of corrections and new days."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.functions.columns import all_not_null
from plumeline.operators.relational import join_summary
from plumeline.schemas import DAILY_SCHEMA, SITE_DAY_KEY
from plumeline.sources.stores import Store
from plumeline.sources.tables import PartitionedTable, cached

# Audit columns record a row's source delivery and whether it `inserted` or `updated` the site-day.
TRACKED_DAILY = (
    StructType(list(DAILY_SCHEMA)).add("delivery", "string").add("change", "string")
)


def yearly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a clean table partitioned by calendar year. Null dates get their own partition.

    Year has low cardinality, so each task can write a sizeable file per year without a shuffle.
    """
    return PartitionedTable(
        spark, path, DAILY_SCHEMA, "year", F.year("date_local"), regroup=False
    )


@dataclass(frozen=True)
class MergeResult:
    """The id of a merged delivery and the start dates of the affected months."""

    delivery: str
    months: set[date]


class HistoryTable:
    """The clean table that deliveries are upserted into.

    It is partitioned by month, so a merge reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = F.trunc("date_local", "month")
        self._table = PartitionedTable(spark, path, TRACKED_DAILY, "month_start", month)

    def load(self, daily: DataFrame) -> None:
        """Overwrite the table with clean rows, leaving the audit columns null."""
        null_audit_cols = dict.fromkeys(
            ("delivery", "change"), F.lit(None).cast("string")
        )
        self._table.replace(daily.withColumns(null_audit_cols))

    def read(self, months: set[date] | None = None) -> DataFrame:
        """Read the clean rows for the given month start dates, or all months by default."""
        return self._table.read(months).select(*DAILY_SCHEMA.names)

    def read_changes(self, delivery_id: str) -> DataFrame:
        """Read all rows with their change type for a delivery: `inserted`, `updated` or `kept`."""
        change = F.when(F.col("delivery") == delivery_id, F.col("change")).otherwise(
            "kept"
        )
        return self._table.read().select(*DAILY_SCHEMA.names, change.alias("change"))

    def merge(
        self, updates: DataFrame, quarantine: Store, delivery_id: str | None = None
    ) -> MergeResult:
        """Upsert a delivery, replacing all existing rows for each site-day in `updates`.

        Rows with a null in the site-day key overwrite the contents of `quarantine`.
        The merge is idempotent, even when retried after a partial failure.
        If omitted, `delivery_id` defaults to a fingerprint of the rows.
        """
        with cached(updates):
            delivery_id = delivery_id or content_fingerprint(updates)
            has_key = all_not_null(*SITE_DAY_KEY)
            quarantine.replace(updates.filter(~has_key))
            valid_updates = updates.filter(has_key)
            months = self._table.partitions_of(valid_updates)
            self._table.finish_pending()
            # New partitions have no existing rows to match or lose. Processing them separately
            # avoids the join and the staging copy, so they are written only once.
            existing_months = self._table.stored_among(months)
            for partitions in (existing_months, months - existing_months):
                incoming = valid_updates.filter(self._table.belongs_in(partitions))
                merged = replace_site_days(
                    self._table.read(partitions), incoming, delivery_id
                )
                self._table.replace_partitions(merged, partitions)
        return MergeResult(delivery_id, months)


def content_fingerprint(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def replace_site_days(
    existing: DataFrame, updates: DataFrame, delivery_id: str
) -> DataFrame:
    """Upsert `updates` into `existing` by site-day, setting audit columns on the incoming rows."""
    inserted_by_delivery = (F.col("delivery") == delivery_id) & (
        F.col("change") == "inserted"
    )
    existing_keys = (
        existing.filter(~inserted_by_delivery.eqNullSafe(True))
        .select(*SITE_DAY_KEY, F.lit("updated").alias("change"))
        .distinct()
    )
    unchanged = join_summary(
        existing, updates.select(*SITE_DAY_KEY).distinct(), SITE_DAY_KEY, "left_anti"
    )
    incoming = join_summary(updates, existing_keys, SITE_DAY_KEY, "left").withColumns(
        {
            "change": F.coalesce("change", F.lit("inserted")),
            "delivery": F.lit(delivery_id),
        }
    )
    return unchanged.unionByName(incoming).select(*TRACKED_DAILY.names)
