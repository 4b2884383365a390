"""Tests that site-day deduplication shuffles once or spreads hot sites, with identical results."""

import math

import pytest
from pyspark.sql import functions as F

from plumeline.operators.ordered import split_hot_groups
from plumeline.quality.readings import one_per_site_day
from plumeline.schemas import SITE_KEY, SITE_DAY_KEY
from plumeline.settings import MAX_SLICE_ROWS, MIN_SLICE_ROWS
from tests.builders import make_daily_df, day
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


def make_small_site_rows(count):
    return [{"state": "Other", "site_num": str(i // 4)} for i in range(count)]


def test_table_without_hot_sites_is_shuffled_once(spark, capsys):
    one_per_site_day(make_daily_df(spark, make_small_site_rows(1000))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("others", [0, 2000], ids=["hot", "ordinary"])
def test_nulls_nans_signed_zeros_and_duplicates_are_consistent_across_plans(
    spark, configure, others
):
    aqis_by_day = [
        [None, math.nan, math.nan, None],
        [-0.0, 0.0],
        [-0.0],
        [math.nan, math.inf],
        [None] * 2,
    ]
    edge_case_rows = [
        {"date_local": day(n), "no2_aqi": aqi}
        for n, aqis in enumerate(aqis_by_day)
        for aqi in aqis
    ]
    null_key_rows = [
        {**dict.fromkeys(SITE_DAY_KEY), "address": address, "no2_aqi": aqi}
        for address, aqi in [(None, 1), ("a", 2), ("", 4), ("", 3), ("", 3)]
    ]
    df = make_daily_df(
        spark, edge_case_rows + null_key_rows + make_small_site_rows(others)
    )
    deduped_df = one_per_site_day(df)
    actual_df = deduped_df.filter(~F.col("state").eqNullSafe("Other"))
    assert_same_rows(
        actual_df.select("date_local", "no2_aqi", "copies", "versions"),
        [
            (day(0), math.nan, 4, 2),
            (day(1), 0.0, 2, 1),
            (day(2), 0.0, 1, 1),
            (day(3), math.inf, 2, 2),
            (day(4), None, 2, 1),
            (None, 3.0, 5, 4),
        ],
    )
    configure({MIN_SLICE_ROWS.key: MIN_SLICE_ROWS.default})
    assert sorted(map(repr, collect_rows(deduped_df))) == sorted(
        map(repr, collect_rows(one_per_site_day(df)))
    )


def test_empty_table_has_no_site_days(spark):
    assert_same_rows(one_per_site_day(make_daily_df(spark, [{}]).limit(0)), [])


@pytest.mark.parametrize("versions", [1, 1000])
def test_skewed_site_day_is_not_sorted_in_a_single_task(spark, versions):
    hot_rows = [{"date_local": day(0), "no2_aqi": i % versions} for i in range(1000)]
    df = make_daily_df(spark, hot_rows + make_small_site_rows(1000))
    regular_df, hot_df = split_hot_groups(df, SITE_KEY)
    assert_same_rows(regular_df.groupBy("state").count(), [("Other", 1000)])
    assert_same_rows(hot_df.groupBy("state").count(), [("S", 1000)])
    counts_df = one_per_site_day(df).groupBy("no2_aqi", "copies", "versions").count()
    assert_same_rows(counts_df, [(0.0, 1000, versions, 1), (None, 1, 1, 1000)])


@pytest.mark.parametrize("count", [1000, 3000])
def test_partition_count_scales_with_row_count(spark, configure, count):
    configure({MAX_SLICE_ROWS.key: 100})
    assert (
        one_per_site_day(
            make_daily_df(spark, make_small_site_rows(count))
        ).rdd.getNumPartitions()
        == count / 100
    )
