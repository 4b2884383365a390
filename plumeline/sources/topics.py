"""Message topics backed by Kafka or by a directory of Parquet files.

Both are read with `schemas.MESSAGE_SCHEMA`, so jobs are independent of the backend.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.operators.records import decode_text
from plumeline.schemas import MESSAGE_SCHEMA
from plumeline.sources.paths import StoragePath
from plumeline.sources.stores import Store

KAFKA_SCHEME = "kafka://"

# Number of low bits that hold the offset in a Kafka message ID. The high bits hold the partition.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic in which each new Parquet file is a batch of messages.

    It must be written either by a single stream or by batch jobs: a streaming sink keeps a metadata
    log, and readers ignore files that are not in it. `settings` holds additional options for
    Spark's file stream source, such as `maxFilesPerTrigger`.
    """

    path: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def from_beginning(self) -> "FolderTopic":
        """Return this topic unchanged, since a new file stream already reads all existing files."""
        return self

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, skipping files that expired before they were read."""
        lenient_topic = replace(
            self, settings={"ignoreMissingFiles": "true", **self.settings}
        )
        return lenient_topic.stream_rows(spark, MESSAGE_SCHEMA)

    def stream_rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream rows with `schema`. Missing files fail the query unless `settings` allows them."""
        reader = spark.readStream.schema(schema).options(**self.settings)
        if StoragePath(spark, self.path).is_file():
            # The file source requires a directory or glob, so use a glob matching only this file.
            return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", self.path))
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        if (StoragePath(messages.sparkSession, self.path) / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path} is written by a stream; readers would miss added files"
            )
        Store.at(self.path).append(self._records(messages))

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return Store.at(self.path).append_stream(
            self._records(messages), checkpoint, every
        )

    @staticmethod
    def _records(messages: DataFrame) -> DataFrame:
        """Set the message key to null and place any extra columns after the message columns."""
        extra_columns = messages.drop(*MESSAGE_SCHEMA.names).columns
        keyless = messages.withColumn("key", F.lit(None).cast("binary"))
        return keyless.select(*MESSAGE_SCHEMA.names, *extra_columns)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. New streams start at the latest offsets and tolerate expired offsets.

    `settings` holds additional options for Spark's Kafka connector, such as `maxOffsetsPerTrigger`,
    `minPartitions` or `kafka.security.protocol`.
    """

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def from_beginning(self) -> "KafkaTopic":
        """Return a copy of this topic whose new streams default to the earliest offsets."""
        return replace(self, settings={"startingOffsets": "earliest", **self.settings})

    def read_options(
        self, spark: SparkSession, starting_offsets: str
    ) -> dict[str, str]:
        """Build the reader options. `minPartitions` splits a hot partition across several tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.settings,
        }

    def store(self) -> Store:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return Store("kafka", {**connection_options, **self.settings})

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.read_options(spark, "earliest"))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark, "latest")
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        self.store().append(to_kafka(messages))

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return self.store().append_stream(to_kafka(messages), checkpoint, every)


Topic = FolderTopic | KafkaTopic


def open_topic(location: str | Topic) -> Topic:
    """Open a topic at `kafka://host:port/name` or a directory, with optional `?option=value`."""
    if not isinstance(location, str):
        return location
    address, _, query = location.partition("?")
    settings = dict(parse_qsl(query, strict_parsing=True))
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, settings)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError("a Kafka location looks like kafka://host:port/topic")
    return KafkaTopic(servers, name, settings)


def format_messages_as_text(messages: DataFrame, id_column: str) -> DataFrame:
    """Select `id_column` followed by the message key and payload decoded as text.

    If `id_column` does not exist, it is populated from `message_id`.
    """
    return messages.select(
        F.col(id_column if id_column in messages.columns else "message_id").alias(
            id_column
        ),
        decode_text(F.col("key")).alias("message_key"),
        decode_text(F.col("payload")).alias("message_value"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    partition = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("received_at"),
        "key",
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Null keys avoid partition skew from high-volume cities."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value")
    )
