"""Partitioned Parquet table with partition-level updates."""

import logging
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from plumeline.operators.relational import join_null_safe, create_local_df
from plumeline.sources.paths import StoragePath, WorkFolder
from plumeline.sources.stores import (
    create_append_writer,
    keeping_files_open,
    overwrite_folder,
)

PartitionValue = date | int | None

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches the prefix of a Spark data file name: the task number and the write job's UUID.
_DATA_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

logger = logging.getLogger(__name__)


class PartitionedTable:
    """Single-writer table in `<partition>=<value>` directories, readable as plain Parquet.

    `value` is the partition expression. It must have low cardinality (a day, month, year or
    constant) because updates enumerate the affected partitions. If `regroup` is set, rows are
    rebalanced before writing, so small partitions get one file and large ones get several. Files
    are sorted by the `order` columns to enable data skipping for filters on those columns.

    Partition overwrites are not atomic: Spark deletes the old partition and then moves the new one
    in, so a failure in between would lose data. Replacement data is therefore staged under
    `_pending`, and every update first completes any interrupted update found there.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str,
        value: Column,
        regroup: bool = True,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._value = value
        self._regroup = regroup
        self._order = order
        self._empty = create_local_df(spark, [], schema)
        self._stored_schema = self._empty.withColumn(partition, value).schema
        self._root = StoragePath(spark, path)

    def partitions(self) -> set[PartitionValue]:
        """Return the values of all existing partitions."""
        is_date = isinstance(self._stored_schema[self.partition].dataType, DateType)
        parse = date.fromisoformat if is_date else int
        values = (folder.partition("=")[2] for folder in self._folders(self._root))
        return {None if value == _NULL_PARTITION else parse(value) for value in values}

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        folders = self._folders(self._root)
        if partitions is not None:
            folders &= set(map(self._folder, partitions))
        if not folders:
            return self._empty
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(self._empty.schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values of `rows`."""
        return {row[0] for row in rows.select(self._value).distinct().collect()}

    def stored_among(
        self, partitions: Collection[PartitionValue]
    ) -> set[PartitionValue]:
        """Return the subset of `partitions` that exist in the table."""
        folders = self._folders(self._root)
        return {
            partition for partition in partitions if self._folder(partition) in folders
        }

    def belongs_in(self, partitions: Collection[PartitionValue]) -> Column:
        """Return a predicate matching rows that belong in any of `partitions`."""
        dtype = self._stored_schema[self.partition].dataType
        matches = self._value.isin(
            [F.lit(str(p)).cast(dtype) for p in partitions if p is not None]
        )
        return matches | self._value.isNull() if None in partitions else matches

    def count_writes(self, partition: PartitionValue) -> int:
        """Count the distinct write jobs that produced a partition's files."""
        matches = map(
            _DATA_FILE_PATTERN.match, (self._root / self._folder(partition)).names()
        )
        return len({match[1] for match in matches if match})

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        overwrite_folder(self.path, self._arranged(rows), partition_by=[self.partition])

    def clear(self, partitions: Collection[PartitionValue]) -> None:
        """Truncate the given partitions."""
        self._clear(map(self._folder, partitions))

    def append(self, rows: DataFrame) -> None:
        self._save(create_append_writer(self._arranged(rows)), self.path)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite `partitions` with the matching `rows`, truncating partitions that have none.

        `rows` may be read from this table, provided `finish_pending` was called first.
        """
        self.finish_pending()
        if not partitions:
            return
        rows = rows.filter(self.belongs_in(partitions))
        existing_folders = set(map(self._folder, partitions)) & self._folders(
            self._root
        )
        if not existing_folders:
            self.append(rows)
            return

        staging_dir = WorkFolder(self._root / "_pending")
        self._save(self._arranged(rows).write, str(staging_dir / "rows"))
        for folder in existing_folders - self._folders(staging_dir / "rows"):
            (staging_dir / "emptied" / folder).touch()
        (staging_dir / "ready").touch()
        self._apply(staging_dir)
        staging_dir.remove(marker="ready")

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert `changes`, replacing existing rows that have the same keys.

        Key matching is null-safe, and the keys must determine the partition. Affected partitions
        are fully rewritten, so this suits tables with bounded partition sizes.
        """
        self.finish_pending()
        if not self.partitions():
            self.append(changes)
            return
        with cached(changes):
            affected = self.partitions_of(changes)
            retained = join_null_safe(
                self.read(affected), changes.select(*keys), keys, "left_anti"
            )
            self.replace_partitions(
                retained.unionByName(changes.select(*retained.columns)), affected
            )

    def finish_pending(self) -> None:
        """Apply any fully staged update left by an interrupted run."""
        for name in (self._root / "_pending").names():
            staging_dir = self._root / "_pending" / name
            if (staging_dir / "ready").exists() and not (
                staging_dir / "applied"
            ).exists():
                logger.warning("finishing the stopped update %s", staging_dir)
                self._apply(staging_dir)

    def _apply(self, staging_dir: StoragePath) -> None:
        staged = self.spark.read.schema(self._stored_schema).parquet(
            str(staging_dir / "rows")
        )
        writer = staged.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer, self.path)
        self._clear(self._folders(staging_dir / "emptied"))
        (staging_dir / "applied").touch()

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with keeping_files_open(self.spark):
            writer.parquet(path, partitionBy=self.partition)

    def _clear(self, folders: Iterable[str]) -> None:
        for folder in folders:
            self._empty.write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing: add the partition column, then optionally rebalance and sort.

        The union rebinds the rows to the table's SparkSession. A stateful stream's session has
        adaptive query execution (AQE) disabled and would ignore the rebalance hint.
        """
        df = self._empty.unionByName(rows.select(*self._empty.columns))
        df = df.withColumn(self.partition, self._value)
        df = df.hint("rebalance", self.partition) if self._regroup else df
        return (
            df.sortWithinPartitions(self.partition, *self._order) if self._order else df
        )

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _folders(self, parent: StoragePath) -> set[str]:
        return {
            name for name in parent.names() if name.startswith(f"{self.partition}=")
        }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
