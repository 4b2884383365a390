"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.reports import estimates, queries
from plumeline.sqltext import load_sql
from plumeline.streaming.queries import stream_approx_active_cities
from tests.compare import collect_rows, run_sql


def assert_estimates_within_tolerance(estimated, exact, num_exact_columns):
    """Assert that the leading columns match exactly and the rest within 5% or 2, whichever is larger."""
    estimated = {
        row[:num_exact_columns]: row[num_exact_columns:]
        for row in collect_rows(estimated)
    }
    exact = {
        row[:num_exact_columns]: row[num_exact_columns:] for row in collect_rows(exact)
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)
        assert [count == 0 for count in estimated[key]] == [
            count == 0 for count in counts
        ]


def test_approx_site_days_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, load_sql("reports/exact_site_days"))
    assert_estimates_within_tolerance(
        queries.approx_site_days(spark, data_dir), exact, 3
    )


def test_site_day_sketch_size_is_bounded_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "'S' AS state",
        "'C' AS county",
        "string(id % 300000) AS site_num",
        "DATE'2020' date_local",
    )
    sketches_df = estimates.site_day_sketches(df)
    assert sketches_df.select(F.length("sketch")).first()[0] <= 17_000
    assert estimates.estimate_site_day_totals(
        sketches_df
    ).first().site_days == pytest.approx(300_000, rel=0.03)


def test_approx_active_cities_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, load_sql("streaming/exact_active_cities"))
    assert_estimates_within_tolerance(
        stream_approx_active_cities(spark, data_dir), exact, 2
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(data_dir, load_sql("reports/aqi_values_by_year"))
    groups = {row[:3]: np.array(row[3]) for row in collect_rows(groups)}
    estimated = collect_rows(queries.approx_aqi_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in estimated) == sorted(groups)
    for row in estimated:
        values, (n, *quantiles) = groups[row[:3]], row[3:]
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.98), quantiles):
            assert value in values
            assert (values < value).sum() <= (q + 0.005) * n + 1
            assert (values <= value).sum() >= (q - 0.005) * n - 1
