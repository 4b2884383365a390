"""Tests that rolling stddev matches `stddev_samp` and skips per-frame aggregation for integers."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumeline.functions.columns import ascending
from plumeline.operators.ordered import with_rolling_stddev
from plumeline.reports.history import rolling_stddev
from tests.builders import make_daily_df, make_df
from tests.compare import assert_same_rows, assert_same_table

VALUES = {
    "index": [*range(-5, 300), None, -0.0, math.nan, math.inf, -math.inf],
    "sparse": [*[None] * 60, 1, 7, math.nan],
    "absent": [None],
    "widest": [-(2**15), 2**15],
    "level": [*[2**15] * 40, 2**15 - 1],
    "fractional": [*range(50), 0.1],
    "huge": [*range(50), 1e15, 1e30],
}


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


def assert_matches_stddev_samp(spark, partition_keys, frame_rows):
    rng = random.Random(frame_rows)
    choices = {"k": [*["hot"] * 9, None, "a", "b"], "t": [None, *range(500)], **VALUES}
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(1500)
    ]
    schema = ", ".join(["k string", "t int", *(f"{name} double" for name in VALUES)])
    df = make_df(spark, rows + rows[:200] + [{"k": "single", "index": 1}], schema)
    order_by = ["t", *VALUES]
    measures = {f"stddev_{name}": name for name in VALUES}
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*ascending(order_by))
        .rowsBetween(1 - frame_rows, 0)
    )
    assert_same_table(
        with_rolling_stddev(df, partition_keys, order_by, frame_rows, measures),
        df.withColumns(
            {
                name: F.stddev_samp(column).over(window)
                for name, column in measures.items()
            }
        ),
    )


@pytest.mark.parametrize("frame_rows", [1, 2, 30])
def test_matches_stddev_samp_with_nulls_duplicates_and_special_values(
    spark, either_plan, frame_rows
):
    assert_matches_stddev_samp(spark, ["k"], frame_rows)


def test_window_frame_can_span_entire_table(spark):
    assert_matches_stddev_samp(spark, [], 100_000)


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(rolling_stddev(make_daily_df(spark, [{}]).limit(0)), [])


def test_only_fractional_columns_use_per_frame_aggregation(
    spark, either_plan, configure, capsys
):
    configure({"spark.sql.debug.maxToStringFields": 99})
    rows = [{"no2_aqi": n, "o3_aqi": n / 2, "so2_aqi": math.nan} for n in range(200)]
    rolling_stddev(make_daily_df(spark, rows)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"stddev_samp\((\w+)", plan) == ["o3_aqi"]
    assert "abs(" not in plan.rpartition("Sort [")[2]
