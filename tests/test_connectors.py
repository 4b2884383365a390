"""Tests for jobs that use Kafka and MongoDB, with both connectors faked by Parquet directories.

No broker or database runs. The tests check the options and data that jobs pass to the connectors.
"""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from plumeline.reports.publishing import SITES_PER_STATE
from plumeline.schemas import DAILY_SCHEMA, OBSERVATION_SCHEMA
from plumeline.sources.topics import open_topic
from plumeline.streaming import alerts, feed, readings
from tests.builders import add_parquet_file, at, make_daily_rows
from tests.compare import assert_same_rows

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
TOPIC_URI = "kafka://broker.example:9092/feed"
COLLECTION_URI = "mongodb://db.example/air.results"
HEAT_ALERT_PAYLOAD = (
    b'{"city":"A","state":"S","timestamp":"2025-07-01T01:00:00.000Z","temperature":31}'
)


@pytest.fixture
def asked(monkeypatch, tmp_path):
    """Redirect each connector to a Parquet directory named after it and capture its options."""
    captured_options = defaultdict(dict)

    def patch_builder(builder_class):
        real_format = builder_class.format
        real_options = builder_class.options

        def fake_format(builder, name):
            if name not in ("kafka", "mongodb"):
                return real_format(builder, name)
            builder.connector = name
            if name == "kafka" and hasattr(builder, "schema"):
                builder.schema(KAFKA_RECORD_SCHEMA)
            return real_format(builder, "parquet").option("path", str(tmp_path / name))

        def capture_options(builder, **options):
            captured_options[getattr(builder, "connector", None)].update(options)
            return real_options(builder, **options)

        monkeypatch.setattr(builder_class, "format", fake_format)
        monkeypatch.setattr(builder_class, "options", capture_options)

    for builder_class in (
        DataFrameReader,
        DataFrameWriter,
        DataStreamReader,
        DataStreamWriter,
    ):
        patch_builder(builder_class)
    return captured_options


@pytest.fixture
def filled_topic(spark, tmp_path):
    records = [
        {"partition": 0, "offset": offset, "timestamp": at(2), "value": value}
        for offset, value in enumerate([b"{}", HEAT_ALERT_PAYLOAD, None])
    ]
    add_parquet_file(
        tmp_path / "kafka", records, StructType.fromDDL(KAFKA_RECORD_SCHEMA)
    )


def test_alerts_stream_from_kafka_to_mongodb(spark, tmp_path, asked, filled_topic):
    alerts.HEAT.start(
        spark, TOPIC_URI, COLLECTION_URI, str(tmp_path / "checkpoint")
    ).awaitTermination()
    stored_df = spark.read.parquet(str(tmp_path / "mongodb"))
    assert_same_rows(stored_df.select("_id", "city"), [(1, "A")])
    assert (asked["kafka"]["subscribe"], asked["kafka"]["startingOffsets"]) == (
        "feed",
        "latest",
    )
    assert asked["mongodb"] == {"connection.uri": COLLECTION_URI}


def test_observations_are_decoded_from_kafka(spark, tmp_path, asked, filled_topic):
    table_path = str(tmp_path / "table")
    checkpoint_path = str(tmp_path / "checkpoint")
    readings.start_latest_conditions(
        spark, TOPIC_URI, table_path, checkpoint_path
    ).awaitTermination()
    stored_df = readings.conditions_table(spark, table_path).read()
    assert_same_rows(
        stored_df.select(OBSERVATION_SCHEMA.names[:5]), [(1, at(2), "A", "S", at(1))]
    )


def test_batch_read_starts_from_earliest_offset(spark, asked, filled_topic):
    assert open_topic(TOPIC_URI).read(spark).count() == 3
    assert asked["kafka"]["startingOffsets"] == "earliest"


@pytest.mark.parametrize("as_stream", [False, True])
def test_batch_and_streaming_replay_publish_same_records(
    spark, tmp_path, asked, as_stream
):
    observation = {"city": "A", "state": "S", "observed_at": at(1), "temperature": 31}
    source = add_parquet_file(
        tmp_path / "observations", [observation], OBSERVATION_SCHEMA
    )
    if as_stream:
        feed.start_replay(
            spark, source, TOPIC_URI, str(tmp_path / "checkpoint")
        ).awaitTermination()
    else:
        feed.replay_observations(spark, source, TOPIC_URI)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kafka")), [(None, HEAT_ALERT_PAYLOAD)]
    )
    assert asked["kafka"] == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "feed",
    }


def test_report_overwrites_its_collection(spark, tmp_path, asked):
    source = add_parquet_file(tmp_path / "clean", make_daily_rows([{}]), DAILY_SCHEMA)
    for _ in range(2):
        assert_same_rows(
            SITES_PER_STATE.publish(spark, source, COLLECTION_URI), [("S", 1)]
        )
    assert asked["mongodb"] == {"connection.uri": COLLECTION_URI}
