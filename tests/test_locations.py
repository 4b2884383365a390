"""Tests for stores, topics and the shared folder. Kafka and MongoDB tests check options only."""

import math
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plumeline import scratch
from plumeline.cleaning.jobs import store_by_year
from plumeline.schemas import DAILY_SCHEMA, MESSAGE_SCHEMA
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store
from plumeline.sources.topics import FolderTopic, from_kafka, to_kafka, open_topic
from tests.builders import (
    add_parquet_file,
    at,
    make_daily_df,
    make_daily_rows,
    make_message_rows,
    make_df,
)
from tests.compare import assert_same_rows, assert_same_table, collect_rows


@pytest.mark.parametrize("prefix", ["", "json:"])
def test_replace_overwrites_existing_data_and_round_trips(spark, tmp_path, prefix):
    store = Store.at(f"{prefix}{tmp_path}").child("report")
    store.replace(make_daily_df(spark, [{"no2_aqi": 1}] * 3))
    df = make_daily_df(
        spark, [{"no2_aqi": math.nan, "city": 'Peña "x"'}, {"date_local": None}]
    )
    assert_same_table(store.replace(df), df)


@pytest.mark.parametrize("prefix", ["", "json:"])
def test_failed_write_preserves_existing_data(spark, tmp_path, prefix):
    store = Store.at(f"{prefix}{tmp_path}/report")
    df = make_daily_df(spark, [{"no2_aqi": 1}])
    for _ in range(2):
        store.replace(df)
    with pytest.raises(Exception, match="lost executor"):
        store.replace(
            df.withColumn("city", F.raise_error(F.lit("lost executor")).cast("string"))
        )
    assert_same_table(store.read(spark, DAILY_SCHEMA), df)
    assert (
        os.listdir(tmp_path) == ["report"] and (tmp_path / "report/_SUCCESS").exists()
    )


def test_replace_rejects_location_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            Store.at(str(location)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replace_rejects_overwriting_its_own_source(spark, tmp_path):
    folder = str(tmp_path / "by year é")
    store_by_year(
        spark,
        add_parquet_file(tmp_path / "by year é2", make_daily_rows([{}]), DAILY_SCHEMA),
        folder,
    )
    with pytest.raises(FileExistsError, match="read from it"):
        store_by_year(spark, f"{folder}/year=2020", f"file://{folder}/")
    with pytest.raises(FileExistsError, match="read from it"):
        Store.at(folder).replace(read_clean(spark, folder))
    assert store_by_year(spark, f"{folder}2", folder).first().row_count == 1


def test_missing_columns_raise_instead_of_reading_as_nulls(spark, tmp_path):
    make_daily_df(spark, [{}]).withColumnRenamed("date_local", "date").write.parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="lacks the columns date_local"):
        read_clean(spark, str(tmp_path / "old"))


def test_append_does_not_commit_files_staged_by_a_killed_job(spark, tmp_path):
    add_parquet_file(
        tmp_path / "_temporary/0/task_1_0000_m_000000",
        make_message_rows(["stale"]),
        MESSAGE_SCHEMA,
    )
    store = Store.at(str(tmp_path))
    store.append(make_df(spark, make_message_rows(["new"]), MESSAGE_SCHEMA))
    assert_same_rows(store.read(spark, MESSAGE_SCHEMA).select("payload"), [(b"new",)])


def test_mongodb_uri_sets_collection_and_hides_credentials_in_repr():
    # Dummy credentials.
    store = Store.at("mongodb://reader:made-up@db.example/air").child("top_cities")
    assert store.format == "mongodb"
    assert store.options["collection"] == "top_cities"
    assert store.options["connection.uri"].endswith("db.example/air")
    assert "made-up" not in repr(store)


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/raw?maxOffsetsPerTrigger=500"
    )
    assert topic.read_options(spark, "latest") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.from_beginning().read_options(spark, "latest")["startingOffsets"]
        == "earliest"
    )
    assert (topic.store().format, topic.store().options["topic"]) == ("kafka", "raw")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a.example:9092")


def test_from_kafka_assigns_unique_ids_and_to_kafka_emits_null_keys(spark):
    record = {"offset": 7, "timestamp": at(), "key": b"k", "value": b"{}"}
    records_df = make_df(
        spark,
        [{**record, "partition": partition} for partition in (0, 1)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka(records_df)
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert len({row[0] for row in collect_rows(messages_df)}) == 2
    assert_same_rows(to_kafka(messages_df), [(None, b"{}")] * 2)


def test_folder_topic_limits_batch_size_and_rejects_mixed_batch_and_stream_writes(
    spark, tmp_path
):
    for i in range(3):
        source_path = add_parquet_file(
            tmp_path / "in", make_message_rows(["{}"], i), MESSAGE_SCHEMA
        )
    output_topic = FolderTopic(str(tmp_path / "out"))
    messages_df = open_topic(f"{source_path}?maxFilesPerTrigger=2").stream(spark)
    query = output_topic.publish_stream(messages_df, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]
    with pytest.raises(ValueError, match="written by a stream"):
        output_topic.publish(FolderTopic(source_path).read(spark))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({scratch.CHECKPOINT_DIR_SETTING: tmp_path})
    paths = {scratch.new_scratch_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(str(tmp_path)) for path in paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_master_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
