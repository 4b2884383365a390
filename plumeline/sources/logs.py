"""Log-structured Parquet tables where a small change writes a small file, at any table size.

Changes are appended and merged on read to produce the current rows. Once a partition exceeds
`LOG_FAN_IN` appends, they are compacted into a single append to the next `level=` folder. File
count and write amplification therefore grow only logarithmically with the number of changes.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.operators.relational import deduplicate_by_key, union_all
from plumeline.settings import LOG_FAN_IN
from plumeline.sources.paths import StoragePath
from plumeline.sources.tables import PartitionValue, PartitionedTable, cached

Transform = Callable[[DataFrame], DataFrame]
TableFactory = Callable[[SparkSession, str], PartitionedTable]

# Metadata columns that a `VersionedTable` stores after its data columns.
VERSION_SCHEMA = "batch_id bigint, withdrawn boolean"


class MergeLog:
    """A merge-on-read table that applies `reduce` (e.g. max per key) to all appended rows.

    `reduce` must ignore duplicate rows and accept its own output as input. This makes interrupted
    writes safe, since at worst they leave some rows stored twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, factory: TableFactory, reduce: Transform
    ):
        self._root = StoragePath(spark, path)
        self._level = lambda index: factory(spark, f"{path}/level={index}")
        self._reduce = reduce

    @classmethod
    def unpartitioned(
        cls, spark: SparkSession, path: str, schema: StructType | str, reduce: Transform
    ) -> "MergeLog":
        factory = partial(
            PartitionedTable,
            schema=schema,
            partition="part",
            value=F.lit(0),
            regroup=False,
        )
        return cls(spark, path, factory, reduce)

    def partitions(self) -> set[PartitionValue]:
        return set().union(*(level.partitions() for level in self._levels()))

    def entries(
        self, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Return the unmerged log entries, so that callers can filter before reducing."""
        return union_all([level.read(partitions) for level in self._levels()])

    def read(self) -> DataFrame:
        return self._reduce(self.entries())

    def add(self, df: DataFrame, compact: Transform | None = None) -> None:
        """Append rows, then apply `compact` (default `reduce`) to partitions over `LOG_FAN_IN`."""
        first_level = self._level(0)
        if not first_level.partitions():
            first_level.append(df)
            return
        with cached(df):
            if partitions := first_level.partitions_of(df):
                first_level.append(df)

        fan_in = max(LOG_FAN_IN.get(first_level.spark), 2)
        for index in count():
            level = self._level(index)
            partitions = {
                value for value in partitions if level.count_writes(value) > fan_in
            }
            if not partitions:
                return
            self._level(index + 1).append(
                (compact or self._reduce)(level.read(partitions))
            )
            level.clear(partitions)

    def _levels(self) -> list[PartitionedTable]:
        num_levels = sum(name.startswith("level=") for name in self._root.names())
        return list(map(self._level, range(max(num_levels, 1))))


class VersionedTable:
    """A table with one row per key, whose upserts and deletes are versioned by micro-batch ID."""

    def __init__(
        self, spark: SparkSession, path: str, factory: TableFactory, keys: Sequence[str]
    ):
        self._keys = keys
        self._log = MergeLog(spark, path, factory, self._newest)

    def partitions(self) -> set[PartitionValue]:
        return self._log.partitions()

    def read(
        self,
        partitions: Collection[PartitionValue] | None = None,
        prefilter: Transform | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding the in-progress batch `before`.

        `prefilter` runs before any shuffle and must filter on key columns only.
        """
        entries = self._log.entries(partitions)
        if before is not None:
            entries = entries.filter(F.col("batch_id") < before)
        latest = self._newest(
            prefilter(entries).select(*entries.columns) if prefilter else entries
        )
        return latest.filter(~F.col("withdrawn")).drop("batch_id", "withdrawn")

    def put(
        self, df: DataFrame, batch_id: int, withdrawn: Column | bool = False
    ) -> None:
        """Upsert rows by key, writing tombstones where `withdrawn` is true."""
        # Keep the previous versions during compaction, since a retry of this batch must read them.
        compact = partial(self._newest, apart=[F.col("batch_id") == batch_id])
        version_columns = {"batch_id": F.lit(batch_id), "withdrawn": F.lit(withdrawn)}
        self._log.add(df.withColumns(version_columns), compact)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the differences."""
        row = F.struct(*old_df.columns)
        combined = old_df.select(*self._keys, row.alias("old")).unionByName(
            new_df.select(*self._keys, row.alias("new")), allowMissingColumns=True
        )
        changes = (
            combined.groupBy(*self._keys)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.coalesce("new", "old").alias("row"), "new")
        )
        self.put(changes.select("row.*", "new"), batch_id, F.isnull("new"))

    def _newest(self, entries: DataFrame, apart: Sequence[Column] = ()) -> DataFrame:
        return deduplicate_by_key(entries, [*self._keys, *apart], [F.desc("batch_id")])
