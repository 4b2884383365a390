"""Tests for merging grow-only counter reports into stored state."""

import random

import pyarrow.parquet as pq

from plumeline.counters import grow_only, queries
from plumeline.operators.relational import create_local_df
from plumeline.schemas import COUNTER_INCREMENT_SCHEMA, COUNTER_REPORT_SCHEMA
from plumeline.sources.datasets import table_path
from tests.builders import add_parquet_file
from tests.compare import assert_same_rows, assert_same_table


def test_merge_is_order_independent_and_monotonic(spark, awkward_dir, tmp_path):
    reports = pq.read_table(table_path(awkward_dir, "counter_states")).to_pylist()
    random.Random(1).shuffle(reports)
    batches = [
        add_parquet_file(tmp_path / str(n), reports[n::3], COUNTER_REPORT_SCHEMA)
        for n in range(3)
    ]
    previous_values = {}
    for batch in (batches[2], batches[0], batches[2], batches[1], batches[0]):
        state_df = grow_only.merge_reports(spark, batch, str(tmp_path / "state"))
        current_values = {row[:2]: row.slot_value or 0 for row in state_df.collect()}
        assert all(
            current_values[slot] >= value for slot, value in previous_values.items()
        )
        previous_values = current_values
    assert_same_table(state_df, queries.merge_counters(spark, awkward_dir))


def test_snapshot_totals_equal_sum_of_deduplicated_increments(spark):
    rows = [("r1", 1, 4), ("r1", 2, 4), ("r1", 2, 4), ("r2", 9, 2**33), ("r3", 1, None)]
    increments_df = create_local_df(
        spark, [("polls", *row) for row in rows], COUNTER_INCREMENT_SCHEMA
    )
    totals_df = grow_only.counter_totals(grow_only.counter_snapshots(increments_df))
    assert_same_rows(
        totals_df, [("polls", 3, 2**33 + 8, ["r1", "r2", "r3"], [8, 2**33, 0])]
    )
