"""Jobs that clean, quarantine, consume, archive and replay messages across topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.times import utc_date
from plumeline.operators.records import decode_text
from plumeline.schemas import OBSERVATION_SCHEMA
from plumeline.sources.paths import StoragePath
from plumeline.sources.stores import ROW_ID, Store
from plumeline.sources.topics import FolderTopic, open_topic
from plumeline.streaming import codec
from plumeline.streaming.running import read_observation_stream


def start_cleaner(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Flatten every API response on the raw topic and publish it to the clean topic."""
    records = codec.flatten_responses(open_topic(source).stream(spark))
    return open_topic(sink).publish_stream(
        codec.to_messages(records), checkpoint, every
    )


def start_quarantining_cleaner(
    spark: SparkSession,
    source: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> dict[str, StreamingQuery]:
    """Publish responses that have an event time and quarantine the rest with a rejection reason.

    Each output has its own query and checkpoint. Validation depends only on the message, so every
    message ends up in exactly one output, even if the queries stop at different offsets.
    """
    messages = open_topic(source).stream(spark)
    valid = codec.to_messages(codec.parse_valid_responses(messages))
    invalid = codec.find_invalid_responses(messages).withColumn(
        ROW_ID, F.col("message_id")
    )
    return {
        "clean": open_topic(sink).publish_stream(valid, f"{checkpoint}/clean", every),
        "quarantine": Store.at(quarantine).append_stream(
            invalid, f"{checkpoint}/quarantine", every
        ),
    }


def decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        *codec.ENVELOPE_COLUMNS, decode_text(F.col("payload")).alias("message_text")
    )


def start_subscriber(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Subscribe to a topic and store the text of every message published after the first start.

    Kafka starts at the latest offsets by default. Directory topics have no such option, so the
    first start runs once with an always-false filter to checkpoint existing files as processed.
    """
    topic, store = open_topic(source), Store.at(sink)
    decoded = decode_messages(topic.stream(spark)).withColumn(
        ROW_ID, F.col("message_id")
    )
    subscribed_marker = StoragePath(spark, checkpoint) / "joined"
    if isinstance(topic, FolderTopic) and not subscribed_marker.exists():
        store.append_stream(decoded.filter(F.lit(False)), checkpoint).awaitTermination()
        subscribed_marker.touch()
    return store.append_stream(decoded, checkpoint, every)


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Parse clean-topic messages into typed rows and add the UTC event date."""
    records = codec.from_messages(messages, codec.ENVELOPE_COLUMNS)
    return records.withColumn("observed_on", utc_date("timestamp"))


def start_archive(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Decode the clean topic into a Parquet table partitioned by observation date."""
    rows = to_archive_rows(open_topic(source).stream(spark))
    return Store.at(sink).append_stream(
        rows, checkpoint, every, partition_by=["observed_on"]
    )


def start_observation_log(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Store the clean topic as typed observations for downstream streaming jobs and models."""
    observations = codec.observations_from_messages(open_topic(source).stream(spark))
    with_row_id = observations.withColumn(ROW_ID, F.col("observation_id"))
    return Store.at(sink).append_stream(with_row_id, checkpoint, every)


def replay_observations(spark: SparkSession, source: str, sink: str) -> None:
    """Publish a stored table of observations to the clean topic."""
    observations = Store.at(source).read_input(spark, OBSERVATION_SCHEMA)
    open_topic(sink).publish(codec.observations_to_messages(observations))


def start_replay(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream observations from a directory to the clean topic as files arrive."""
    messages = codec.observations_to_messages(read_observation_stream(spark, source))
    return open_topic(sink).publish_stream(messages, checkpoint, every)
