"""Partitioned table updates modify only affected partitions and recover from a crash at any point."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.operators.relational import create_local_df
from plumeline.sources.tables import PartitionedTable
from tests.builders import add_parquet_file
from tests.compare import assert_same_rows

SCHEMA = "on date, k string, v int"
A = date(2020, 1, 1)
B = date(2021, 1, 1)
C = date(2022, 1, 1)
INITIAL_ROWS = [(A, "a", 1), (A, None, 2), (B, "b", 3), (None, "n", 4)]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stored(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "my table"), SCHEMA, "year", F.year("on")
    )
    table.replace(create_local_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def upsert(table, *rows):
    table.upsert(create_local_df(table.spark, rows, SCHEMA), ["on", "k"])


def test_upsert_replaces_by_key_and_preserves_other_partitions(stored):
    unaffected_files = [
        path for path in stored.read().inputFiles() if "year=2021" in path
    ]
    for _ in range(2):
        upsert(stored, (A, None, 20), (None, "n", 40), (C, "c", 5))
    expected = [(A, "a", 1), (A, None, 20), (B, "b", 3), (None, "n", 40), (C, "c", 5)]
    assert_same_rows(stored.read(), expected)
    assert unaffected_files and set(unaffected_files) <= set(stored.read().inputFiles())
    assert os.listdir(f"{stored.path}/_pending") == []


def test_read_returns_only_requested_partitions(stored):
    assert_same_rows(stored.read({2021, None}), INITIAL_ROWS[2:])
    assert_same_rows(stored.read(set()), [])


def test_partition_can_be_emptied_and_repopulated(stored):
    stored.replace_partitions(stored.read().filter("v = 1 OR v = 4"), {2020, 2021})
    assert_same_rows(stored.read(), [INITIAL_ROWS[0], INITIAL_ROWS[3]])
    stored.replace_partitions(stored.read().limit(0), {2020, None})
    assert_same_rows(stored.read(), [])
    upsert(stored, *INITIAL_ROWS)
    assert_same_rows(stored.read(), INITIAL_ROWS)


def test_failed_update_leaves_table_unchanged(stored):
    failing_df = stored.read().withColumn(
        "v", F.raise_error(F.lit("lost executor")).cast("int")
    )
    with pytest.raises(Exception, match="lost executor"):
        stored.replace_partitions(failing_df, {2020})
    stored.finish_pending()
    assert_same_rows(stored.read(), INITIAL_ROWS)


def test_crash_during_partition_swap_loses_no_rows(stored, monkeypatch):
    def truncate_partition_and_crash(table, _):
        create_local_df(table.spark, [], SCHEMA).write.parquet(
            f"{table.path}/year=2020", "overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(PartitionedTable, "_apply", truncate_partition_and_crash)
        upsert(stored, (A, "a", 10))

    upsert(stored, (A, "later", 7))
    assert_same_rows(stored.read(), [(A, "a", 10), (A, "later", 7), *INITIAL_ROWS[1:]])
    upsert(stored, (B, "b", 30))
    assert_same_rows(stored.read({2020}), [(A, "a", 10), (A, "later", 7), (A, None, 2)])


def test_first_write_ignores_files_staged_by_aborted_write(spark, tmp_path):
    staging_dir = tmp_path / "_temporary/0/task_1_0000_m_000000/year=2020"
    add_parquet_file(
        staging_dir, [{"on": A, "k": "a", "v": 0}], StructType.fromDDL(SCHEMA)
    )
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "year", F.year("on"))
    upsert(table, *INITIAL_ROWS)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_replace_ignores_session_partition_overwrite_mode(stored, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    stored.replace(create_local_df(stored.spark, INITIAL_ROWS[:1], SCHEMA))
    assert_same_rows(stored.read(), INITIAL_ROWS[:1])
