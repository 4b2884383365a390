"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from plumeline.functions import arrays, columns, geo, numbers, statistics, times
from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows


def assert_expression_results(spark, expression, input_type, cases):
    df = make_df(
        spark,
        [{"n": n, "v": v} for n, (v, _) in enumerate(cases)],
        f"n int, v {input_type}",
    )
    expected = [(n, expected_value) for n, (_, expected_value) in enumerate(cases)]
    assert_same_rows(df.repartition(1).select("n", expression), expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_decimals_nan_and_infinity(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "7": 7.0,
        " +.5 ": 0.5,
        "5.": 5.0,
        "-1.5E+2": -150.0,
        "\t8\n": 8.0,
        "007": 7.0,
    }
    non_finite = {
        "nan": math.nan,
        " NaN": math.nan,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    invalid = [None, "", " ", "n/a", "<4", "3,5", "1e", ".", "1 2"]
    invalid += ["1d", "2f ", "0x1p3", "-NaN", "\x015"]
    cases = [*valid.items(), *non_finite.items(), *((text, None) for text in invalid)]
    assert_expression_results(spark, numbers.parse_number("v"), "string", cases)


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid = [
        "2015-02-29",
        "2016-2-9",
        "2016-02-09 ",
        "2016-02-09\n",
        "2016",
        "0000-01-01",
        "",
    ]
    cases = [
        ("2016-02-29", date(2016, 2, 29)),
        (None, None),
        *((text, None) for text in invalid),
    ]
    assert_expression_results(spark, times.parse_date("v"), "string", cases)


def test_parse_timestamp_requires_time_zone(spark):
    cases = [
        ("2025-07-01T10:00:00Z", at(10)),
        ("2025-07-01T05:00:00.000-05:00", at(10)),
        ("2025-07-01T15:30:00+0530", at(10)),
        ("2025-07-01T12:00+02", at(10)),
        ("2025-07-01T10:00:00.0000019Z", at(10, micros=1)),
        ("2025-07-01T10:00:00", None),
        ("2025-07-01", None),
        ("2025-07-01T25:00:00Z", None),
        ("2025-07-01T10:00:00+25:00", None),
        ("now", None),
    ]
    assert_expression_results(spark, times.parse_timestamp("v"), "string", cases)


def test_utc_date_and_hour_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    date_cases = [(at(23, 59), date(2025, 7, 1)), (before_epoch, date(1969, 12, 31))]
    assert_expression_results(spark, times.utc_date("v"), "timestamp", date_cases)
    assert_expression_results(
        spark, times.utc_hour("v"), "timestamp", [(at(3, 59), at(3)), (None, None)]
    )


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    cases = [(at(micros=1_999_999), 1), (at(), 0), (at(micros=-1), -1)]
    assert_expression_results(
        spark, times.seconds_between(F.lit(at()), "v"), "timestamp", cases
    )


def test_annual_range_can_span_year_boundary(spark):
    month_days = [(12, 20), (12, 21), (2, 29), (3, 20), (3, 21)]
    dates = [date(2020, month, day) for month, day in month_days]
    is_winter = times.in_annual_range("v", (12, 21), (3, 20))
    assert_expression_results(
        spark, is_winter, "date", list(zip(dates, [False, True, True, True, False]))
    )
    is_spring = times.in_annual_range("v", (3, 1), (3, 20))
    assert_expression_results(
        spark, is_spring, "date", list(zip(dates, [False, False, False, True, False]))
    )


def test_maps_months_to_seasons(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    cases = [(date(2020, month, 1), season) for month, season in enumerate(seasons, 1)]
    assert_expression_results(
        spark, times.season_of("v"), "date", [*cases, (None, "Winter")]
    )


def test_month_index_round_trips_to_month_start(spark):
    cases = [
        (date(2019, 12, 31), date(2019, 12, 1)),
        (date(2020, 1, 1), date(2020, 1, 1)),
    ]
    assert_expression_results(
        spark, times.month_start(times.month_index("v")), "date", cases
    )


def test_bearings_map_to_nearest_compass_point(spark):
    cases = [
        (0, "N"),
        (22, "N"),
        (23, "NE"),
        (180, "S"),
        (337, "NW"),
        (338, "N"),
        (360, "N"),
    ]
    assert_expression_results(spark, geo.compass_point(F.col("v")), "int", cases)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4, 7, 8, 9])
def test_binary_search_counts_elements_less_or_equal_to_target(spark, length):
    values = [2 * (index // 2) for index in range(length)]
    count_expr = arrays.count_less_or_equal(
        F.lit(values).cast("array<int>"), length, F.col("v")
    )
    cases = [
        (target, sum(value <= target for value in values)) for target in range(-1, 11)
    ]
    assert_expression_results(spark, count_expr, "int", cases)


def test_nearest_rank_quantile_rounds_rank_up(spark):
    cases = [(list(range(1, 21)), 19), (list(range(1, 22)), 20), ([5], 5), ([], None)]
    assert_expression_results(
        spark, arrays.nearest_rank_quantile("v", 95, 100), "array<int>", cases
    )


def test_sort_key_matches_ascending_order(spark):
    pairs = [(a, b) for a in (None, "b", "B") for b in (None, math.nan, math.inf, -1.0)]
    rows = [{"n": n, "a": a, "b": b} for n, (a, b) in enumerate(pairs)]
    rows = make_df(spark, rows, "n int, a string, b double")
    for order_by in (columns.sort_key(["a", "b"]), columns.ascending(["a", "b"])):
        assert [row.n for row in rows.orderBy(order_by).collect()] == list(range(12))[
            ::-1
        ]


def test_slope_and_correlation_are_null_for_constant_column_across_partitions(spark):
    df = spark.range(1000, numPartitions=13).select(
        F.lit(0.1).alias("flat"), F.col("id").cast("double").alias("rising")
    )
    constant = F.col("flat")
    increasing = F.col("rising")
    result_df = df.agg(
        statistics.slope(increasing, constant),
        statistics.correlation(increasing, constant),
        statistics.slope(3 * increasing, increasing),
        statistics.correlation(increasing, -increasing),
    )
    assert_same_rows(collect_rows(result_df), [(None, None, 3.0, -1.0)])
