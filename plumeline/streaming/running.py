"""Shared utilities for streaming jobs: input streams, micro-batch execution and table specs."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.functions.columns import any_of
from plumeline.functions.times import to_micros, time_bucket, utc_date
from plumeline.operators.relational import broadcast_if_small
from plumeline.schemas import OBSERVATION_SCHEMA
from plumeline.sources.logs import VERSION_SCHEMA, VersionedTable, Transform
from plumeline.sources.stores import start_checkpointed
from plumeline.sources.tables import PartitionedTable
from plumeline.sources.topics import FolderTopic, open_topic
from plumeline.streaming.codec import observations_from_messages

# A faulty clock can report any year, so partition dates are clamped to this range.
_MIN_PARTITION_DATE = date(1970, 1, 1)
_MAX_PARTITION_DATE = date(2200, 1, 1)

# Number of most recent days that get their own range predicate. Earlier days share one range.
_MAX_SEPARATE_DAYS = 16

logger = logging.getLogger(__name__)


def partition_day(timestamp_col: Column | str) -> Column:
    return F.least(
        F.greatest(utc_date(timestamp_col), F.lit(_MIN_PARTITION_DATE)),
        F.lit(_MAX_PARTITION_DATE),
    )


@dataclass(frozen=True)
class DailyTableSpec:
    """Spec for a table partitioned by the UTC date of the `instant` column.

    A batch only writes to the partitions it affects.
    """

    schema: StructType | str
    instant: str

    def at(self, spark: SparkSession, path: str) -> PartitionedTable:
        day = partition_day(self.instant)
        return PartitionedTable(
            spark, path, self.schema, "day", day, order=[self.instant]
        )


@dataclass(frozen=True)
class UpsertTableSpec:
    """Spec for a date-partitioned table that is upserted on `keys`, which include `instant`."""

    schema: str
    instant: str
    keys: Sequence[str]

    def at(self, spark: SparkSession, path: str) -> VersionedTable:
        versioned_spec = DailyTableSpec(
            f"{self.schema}, {VERSION_SCHEMA}", self.instant
        )
        return VersionedTable(spark, path, versioned_spec.at, self.keys)


@dataclass(frozen=True)
class Cells:
    """The (key, time bucket) cells affected by a batch, used to prune reads of a stored table."""

    rows: DataFrame
    length: timedelta
    days: set[date]
    block_ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, bucket_size: timedelta) -> "Cells":
        """Build cells from key columns and `block`, the `time_bucket` index for `bucket_size`."""
        day = partition_day(
            F.timestamp_micros(F.col("block") * to_micros(bucket_size))
        ).alias("day")
        bounds = F.min("block").alias("first"), F.max("block").alias("last")
        daily_stats = sorted(
            df.groupBy(day).agg(*bounds, F.count("*").alias("cells")).collect()
        )
        older = daily_stats[:-_MAX_SEPARATE_DAYS]
        recent = daily_stats[-_MAX_SEPARATE_DAYS:]
        ranges = [(older[0].first, older[-1].last)] if older else []
        ranges += [(row.first, row.last) for row in recent]
        cells_df = broadcast_if_small(df, sum(row.cells for row in daily_stats))
        return cls(cells_df, bucket_size, {row.day for row in daily_stats}, ranges)

    @classmethod
    def holding(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        timestamp_col: str,
        bucket_size: timedelta,
    ) -> "Cells":
        """Return the cells that contain the rows of `df`."""
        return cls.of(
            df.select(*keys, time_bucket(timestamp_col, bucket_size).alias("block")),
            bucket_size,
        )

    def picker(self, timestamp_col: str) -> Transform:
        """Return a transform that filters a table to the rows in these cells.

        The semi join only shuffles when there are too many cells to broadcast.
        """

        def bucket_start(bucket: int) -> Column:
            return F.timestamp_micros(F.lit(bucket * to_micros(self.length)))

        range_predicates = [
            (F.col(timestamp_col) >= bucket_start(first))
            & (F.col(timestamp_col) < bucket_start(last + 1))
            for first, last in self.block_ranges
        ]

        def filter_to_cells(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(any_of([F.lit(False), *range_predicates]))
            bucketed_df = in_range_df.withColumn(
                "block", time_bucket(timestamp_col, self.length)
            )
            return bucketed_df.join(self.rows, self.rows.columns, "left_semi").select(
                *df.columns
            )

        return filter_to_cells


def read_observation_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream typed observations from a Parquet directory or the clean Kafka topic.

    The stream fails if a file is deleted while its batch is running, unless the directory path ends
    in `?ignoreMissingFiles=true`.
    """
    topic = open_topic(source)
    if isinstance(topic, FolderTopic):
        return topic.stream_rows(spark, OBSERVATION_SCHEMA)
    return observations_from_messages(topic.stream(spark))


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` with each micro-batch and its ID.

    `process_batch` must be idempotent, because the last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_checkpointed(writer, checkpoint, every)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    While waiting, log a warning whenever a watermark drops late rows.
    """
    last_checked_batch = dict.fromkeys(queries, -1)
    try:
        while last_checked_batch:
            for query in list(last_checked_batch):
                terminated = query.awaitTermination(timeout=1)
                last_checked_batch[query] = _warn_of_late_rows(
                    query, last_checked_batch[query]
                )
                if terminated:
                    del last_checked_batch[query]
    finally:
        for query in last_checked_batch:
            query.stop()


def _warn_of_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log late rows dropped in batches after `last_batch_id` and return the last ID checked."""
    last_progress = query.lastProgress
    if (
        not last_progress
        or not last_progress.stateOperators
        or last_progress.batchId <= last_batch_id
    ):
        return last_batch_id
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            if dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                # Rows are pre-aggregated per window before being dropped, so this is a lower bound.
                logger.warning(
                    "batch %d dropped at least %d late rows", last_batch_id, dropped
                )
    return last_batch_id
