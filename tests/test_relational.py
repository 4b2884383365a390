"""Tests for deduplication, joins and reshaping."""

import math

from pyspark.sql import functions as F

from plumeline.operators import relational
from plumeline.settings import MAX_BROADCAST_ROWS
from tests.builders import make_df
from tests.compare import assert_same_rows


def make_keyed_df(spark, value_col, keys):
    return make_df(
        spark, [{"k": key, value_col: 1} for key in keys], f"k string, {value_col} int"
    )


def test_deduplicate_by_key_keeps_smallest_row(spark):
    rows = [
        ("a", 9.0, 1),
        ("a", 4.0, 2),
        ("a", None, 0),
        (None, None, 1),
        (None, math.nan, 2),
    ]
    df = relational.create_local_df(
        spark, rows, "k string, v double, w int"
    ).repartition(3)
    assert_same_rows(
        relational.deduplicate_by_key(df, ["k"]), [("a", 4.0, 2), (None, math.nan, 2)]
    )
    assert_same_rows(
        relational.deduplicate_by_key(df.select("k"), ["k"]), [("a",), (None,)]
    )


def test_mean_of_means_weights_groups_equally(spark):
    df = relational.create_local_df(
        spark, [(1, 10.0), (1, 20.0), (2, 60.0)], "site int, v double"
    )
    assert_same_rows(relational.mean_of_means(df, ["site"], [], "v"), [(37.5,)])


def test_null_keys_match_only_in_null_safe_join(spark):
    left = make_keyed_df(spark, "l", ["a", "b", None])
    right = make_keyed_df(spark, "r", ["b", "c", None])
    assert_same_rows(
        relational.join_all([left, right], ["k"]),
        [("a", 1, None), ("b", 1, 1), ("c", None, 1), (None, 1, None), (None, None, 1)],
    )
    assert_same_rows(
        relational.join_null_safe(left, right, ["k"]), [("b", 1, 1), (None, 1, 1)]
    )


def test_broadcasts_only_within_row_limit(spark, configure):
    configure({MAX_BROADCAST_ROWS.key: 10})
    df = spark.range(10)
    assert relational.broadcast_if_small(df, 10) is not df
    assert relational.broadcast_if_small(df, 11) is df


def test_duplicate_rows_get_unique_ids(spark):
    duplicates_df = spark.range(100, numPartitions=7).select(F.lit("same").alias("v"))
    ids = [row.row_id for row in relational.with_row_ids(duplicates_df).collect()]
    assert len(set(ids)) == 100
    assert min(ids) >= 0
