"""Tests that new month partitions are written once and interrupted merges complete on retry."""

import uuid

import pytest

from plumeline.cleaning.deliveries import HistoryTable
from plumeline.sources.stores import Store
from plumeline.sources.tables import PartitionedTable
from tests.builders import make_daily_df, day
from tests.compare import assert_same_rows
from tests.test_batch_cost import count_written_and_shuffled_rows

COLUMNS = ["county", "date_local", "no2_aqi"]
UNCHANGED = [
    *[("C", day(1), 1.0)] * 2,
    (None, day(0), 2.0),
    ("C", None, 3.0),
    ("C", day(100), 4.0),
]
REPLACED = [("C", day(0), 5.0), ("C", day(0), 6.0)]
UPDATED = [("C", day(0), None)] * 3
INSERTED = [("C", day(2), 7.0), *[("C", day(40), 8.0)] * 2, ("C", day(70), None)]
REJECTED = [(None, day(0), 9.0), (None, day(40), 9.0), ("C", None, 9.0)]


class SimulatedFailure(Exception):
    pass


def readings(spark, rows):
    return make_daily_df(spark, [dict(zip(COLUMNS, row)) for row in rows])


def assert_changes(history, merge_result, **rows_by_change):
    expected = [
        (*row, change) for change, rows in rows_by_change.items() for row in rows
    ]
    assert_same_rows(
        history.read_changes(merge_result.delivery).select(*COLUMNS, "change"), expected
    )


@pytest.fixture
def history(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"))
    table.load(readings(spark, UNCHANGED + REPLACED))
    return table


@pytest.fixture
def quarantine(tmp_path):
    return Store.at(str(tmp_path / "quarantine"))


def test_new_month_is_shuffled_and_written_once_when_merged_with_updates(
    spark, history, quarantine, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    new_month_rows = [(str(county), day(40), 1.0) for county in range(1000)]
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        merge_result = history.merge(
            readings(spark, UPDATED + new_month_rows), quarantine
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows_written, rows_shuffled = count_written_and_shuffled_rows(spark, job_group)
    assert 1000 < rows_written < 1100
    assert rows_shuffled < 1100
    assert_changes(
        history, merge_result, kept=UNCHANGED, updated=UPDATED, inserted=new_month_rows
    )


@pytest.mark.parametrize(
    "stop", [None, "in corrections", "before new months", "in new months"]
)
def test_merge_with_nulls_and_duplicates_recovers_from_each_failure_point(
    spark, history, quarantine, monkeypatch, stop
):
    delivery_df = readings(spark, UPDATED + INSERTED + REJECTED)
    real_append = PartitionedTable.append

    def inject_failure(table, rows):
        if stop == "in new months":
            real_append(table, rows.filter("no2_aqi = 8").limit(1))
        raise SimulatedFailure

    if stop:
        method_name = "_apply" if stop == "in corrections" else "append"
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(PartitionedTable, method_name, inject_failure)
            history.merge(delivery_df, quarantine)

    merge_result = history.merge(delivery_df, quarantine)
    assert merge_result.months == {day(0), day(31), day(60)}
    assert_changes(
        history, merge_result, kept=UNCHANGED, updated=UPDATED, inserted=INSERTED
    )
    assert_same_rows(
        quarantine.read(spark, delivery_df.schema).select(*COLUMNS), REJECTED
    )


@pytest.mark.parametrize("count", [0, 3])
def test_empty_or_fully_rejected_delivery_leaves_history_unchanged(
    spark, history, quarantine, count
):
    merge_result = history.merge(readings(spark, REJECTED).limit(count), quarantine)
    assert_changes(history, merge_result, kept=UNCHANGED + REPLACED)
