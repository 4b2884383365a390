"""Tests that sliced windows match native windows and distribute hot groups across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumeline.functions.columns import ascending
from plumeline.operators import ordered
from plumeline.operators.ordered import (
    rank_descending,
    with_running_total,
    with_rolling_aggregates,
)
from plumeline.scratch import materialize
from plumeline.settings import MAX_SLICE_ROWS
from tests.builders import at, make_df
from tests.compare import assert_same_table

pytestmark = pytest.mark.usefixtures("as_if_huge")


def make_skewed_df(spark, count, num_duplicates=0):
    """Build `count` rows, about two thirds with one hot key, plus `num_duplicates` identical rows."""
    rng = random.Random(count)
    rows = [
        {
            "k": "hot" if rng.random() < 2 / 3 else rng.choice([None, *"abcxyz"]),
            "t": rng.choice([None, *[at(micros=rng.randrange(500))] * 9]),
            "v": rng.choice(
                [None, math.nan, math.inf, *[float(rng.randrange(-50, 50))] * 97]
            ),
            "n": i,
        }
        for i in range(count)
    ]
    rows += [{"k": "hot", "t": at(micros=250), "v": 1.0, "n": -1}] * num_duplicates
    return make_df(spark, rows, "k string, t timestamp, v double, n int").repartition(
        5, "n", "t"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("frame_rows", [1, 2, 30])
@pytest.mark.parametrize(
    "count, copies", [(9, 0), (200, 0), (9000, 0), (6000, 5000), (0, 3000)]
)
def test_rolling_frames_span_slice_boundaries(spark, count, copies, frame_rows):
    df = make_skewed_df(spark, count, copies).drop("n")
    aggregates = {"total": F.sum("v"), "rows": F.count("*"), "oldest": F.first("t")}
    window = (
        Window.partitionBy("k").orderBy(*ascending("tv")).rowsBetween(1 - frame_rows, 0)
    )
    assert_same_table(
        with_rolling_aggregates(df, ["k"], ["t", "v"], frame_rows, aggregates),
        df.withColumns({name: expr.over(window) for name, expr in aggregates.items()}),
    )


@pytest.mark.parametrize("copies", [0, 20_000])
def test_hot_groups_and_duplicate_rows_are_split_across_tasks(spark, copies):
    df = make_skewed_df(spark, 20_000, copies)
    rolling_df = with_rolling_aggregates(
        df, ["k"], ["t", "v"], 30, {"total": F.sum("v")}
    )
    assert largest_task_share(rolling_df.checkpoint()) < 0.25


@pytest.mark.parametrize("count", [4000, 40_000])
def test_slice_size_stays_bounded_as_input_grows(spark, configure, monkeypatch, count):
    configure({MAX_SLICE_ROWS.key: 500})
    monkeypatch.setattr(ordered, "PROBES_PER_TASK", 1)
    df = make_skewed_df(spark, count)
    rolling_df = with_rolling_aggregates(
        df, ["k"], ["n"], 3, {"total": F.sum("n")}
    ).checkpoint()
    window = Window.partitionBy("k").orderBy("n").rowsBetween(-2, 0)
    assert_same_table(rolling_df, df.withColumn("total", F.sum("n").over(window)))
    assert largest_task_share(rolling_df) * count < 1200


def test_only_hot_groups_are_sampled_and_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    input_df = spark.range(9000).selectExpr(
        "if(id < 3000, -1, id % 1000) AS k", "1 AS v"
    )
    rolling_df = with_rolling_aggregates(
        input_df, ["k"], ["v"], 5, {"total": F.sum("v")}
    )
    assert rolling_df.filter("total = 5").count() == (3000 - 4) + 1000 * (6 - 4)
    key_dfs = [
        df.select("k" if "k" in df.columns else "key.k").distinct()
        for df in materialized_dfs
    ]
    assert [df.collect() for df in key_dfs] == [[(-1,)]] * 3


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("count", [1, 9, 5000])
def test_running_totals_accumulate_across_slices(spark, keys, count):
    df = make_skewed_df(spark, count)
    window = Window.partitionBy(*keys).orderBy(*ascending("tn"))
    assert_same_table(
        with_running_total(df, keys, ["t", "n"], F.col("n"), "total"),
        df.withColumn("total", F.sum("n").over(window)),
    )


def test_running_totals_split_hot_group_and_tolerate_unrepresentative_sample(spark):
    df = make_skewed_df(spark, 5000)
    totals_df = with_running_total(df, ["k"], ["n"], F.col("n"), "total")
    assert largest_task_share(totals_df.checkpoint()) < 0.5
    sample_df = df.filter("k = 'a'")
    assert_same_table(
        with_running_total(df, ["k"], ["n"], F.col("n"), "total", sample_df), totals_df
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_ranks_put_nan_first_and_null_last(spark, keys):
    df = make_skewed_df(spark, 3000)
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("v"), *ascending("tn"))
    assert_same_table(
        rank_descending(df, keys, "v", ["t", "n"]),
        df.withColumn("rank", F.row_number().over(window)),
    )
