"""Tests that every query handles empty input tables."""

import pytest

from plumeline.catalog import all_queries, run_query

# Queries that return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    "fit_linear": 5,
    "global_mean": 1,
    "global_means_full_key": 4,
    "raw_column_profile": 16,
    "report_suite": 10,
}


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(run_query(spark, name, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
