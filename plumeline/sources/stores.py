"""Storage backends for results: Parquet folders, JSON Lines folders and MongoDB collections."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plumeline.scratch import materialize
from plumeline.sources.paths import StoragePath, WorkFolder

MONGODB_SCHEMES = ("mongodb://", "mongodb+srv://")
JSON_PREFIX = "json:"

# Upsert key that MongoDB uses to identify a row that is written again.
ROW_ID = "_id"

# Maximum number of partition files a write task keeps open, unless set in the session config.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64

# Matches batch write output: data files, partition folders, markers and staging folders.
_RESULT_ENTRY_PATTERN = re.compile(
    r"part-.+|\w+=.*|_SUCCESS|_temporary|_pending|__magic.*|\.spark-.+"
)


@dataclass(frozen=True)
class Store:
    """A Spark data source format and the options that identify a dataset in it."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def at(cls, location: "str | Store") -> "Store":
        """Return the store for `mongodb://host/db.collection`, `json:<path>` or a Parquet path."""
        if isinstance(location, Store):
            return location
        if location.startswith(MONGODB_SCHEMES):
            return cls("mongodb", {"connection.uri": location})
        if location.startswith(JSON_PREFIX):
            return cls("json", {"path": location.removeprefix(JSON_PREFIX)})
        return cls("parquet", {"path": location})

    def child(self, name: str) -> "Store":
        """Return the store for the collection or subfolder `name` in this database or folder."""
        if "path" in self.options:
            return Store(
                self.format, {**self.options, "path": f"{self.options['path']}/{name}"}
            )
        return Store(self.format, {**self.options, "collection": name})

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return (
            spark.read.format(self.format).options(**self.options).schema(schema).load()
        )

    def read_input(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns in `schema` from an externally written table.

        Parquet columns are validated first. Spark fills missing columns with nulls, so reading the
        wrong table would otherwise return an empty-looking result instead of failing.
        """
        if self.format == "parquet":
            actual = {
                name.lower()
                for name in spark.read.options(**self.options).parquet().columns
            }
            if missing := [name for name in schema.names if name not in actual]:
                raise ValueError(
                    f"{self.options['path']} lacks the columns {', '.join(missing)}"
                )
        return self.read(spark, schema).select(*schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the store with `df` and read it back to avoid recomputation.

        Existing data is preserved until `df` has been fully computed.
        """
        if "path" in self.options:
            overwrite_folder(self.options["path"], df, self.format)
        else:
            writer = materialize(df).write.format(self.format).options(**self.options)
            writer.mode("overwrite").save()
        return self.read(df.sparkSession, df.schema)

    def append(self, df: DataFrame) -> None:
        create_append_writer(df).format(self.format).options(**self.options).save()

    def append_stream(
        self,
        df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start a streaming append: exactly-once for folders, at-least-once for topics.

        MongoDB upserts rows that have a `ROW_ID`. That column is dropped for all other sinks.
        """
        if self.format != "mongodb":
            df = df.drop(ROW_ID)
        writer = (
            df.writeStream.format(self.format)
            .options(**self.options)
            .outputMode("append")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return start_checkpointed(writer, checkpoint, trigger_interval)


def overwrite_folder(
    path: str,
    df: DataFrame,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite `path` with `df`, leaving the existing output intact if computing `df` fails.

    The data is first staged in a hidden sibling folder, then Spark overwrites the target from that
    copy. The staged copy is kept if the overwrite fails. Raise `FileExistsError` if the target
    contains input files of `df` or anything other than previous Spark output.
    """
    spark = df.sparkSession
    folder = StoragePath(spark, path)
    names = folder.names()
    if not names:
        with keeping_files_open(spark):
            create_append_writer(df).save(
                path, file_format, partitionBy=list(partition_by)
            )
        return
    if unexpected := sorted(
        name for name in names if not _RESULT_ENTRY_PATTERN.fullmatch(name)
    ):
        raise FileExistsError(
            f"{folder} is not an earlier result: it holds {unexpected[0]}"
        )
    if folder.holds_any(df.inputFiles()):
        raise FileExistsError(
            f"{folder} can't be replaced by rows that are read from it"
        )

    staging_folder = WorkFolder(folder.parent(), prefix=".replacement-")
    try:
        create_append_writer(df).parquet(str(staging_folder / "rows"))
    except Exception:
        staging_folder.remove(marker="rows/_SUCCESS")
        raise
    staged_df = spark.read.schema(df.schema).parquet(str(staging_folder / "rows"))
    writer = staged_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with keeping_files_open(spark):
        writer.save(path, file_format, partitionBy=list(partition_by))
    staging_folder.remove(marker="rows/_SUCCESS")


@contextmanager
def keeping_files_open(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers so that partitioned writes skip sorting.

    By default, a task sorts all of its rows by partition, buffering them uncompressed. Here, a task
    falls back to sorting its remaining rows only once it reaches `MAX_OPEN_FILES` partitions.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own output.

    By default, all jobs share a staging folder under the output path, so a job would also commit
    files left by a killed job. A unique application attempt ID isolates each write.
    """
    attempt_id = uuid.uuid4().int % 2**31
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def start_checkpointed(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    With a `trigger_interval` such as `30 seconds`, the query runs until stopped. Otherwise, it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
