"""Tests for reports and data quality checks on inputs small enough to verify by hand."""

import math
from datetime import date

import pytest

from plumeline.quality import coverage, readings, stations
from plumeline.reports import exceedances, history, patterns
from plumeline.schemas import (
    AQI_COLUMNS,
    CITY_KEY,
    DAILY_SCHEMA,
    MEASURE_COLUMNS,
    RURAL,
    SITE_KEY,
)
from tests.builders import add_parquet_file, make_daily_df, make_daily_rows, day
from tests.compare import assert_same_rows


def test_full_site_key_distinguishes_same_site_number_across_counties(spark):
    df = make_daily_df(
        spark,
        [
            {
                "county": county,
                "date_local": day(0),
                "no2_mean": value,
                "no2_aqi": value,
            }
            for county, value in [("A", 10), ("B", 30)]
        ],
    )
    for key, site_count, mean in [
        (history.SITE_NUMBER_KEY, 1, 10.0),
        (SITE_KEY, 2, 20.0),
    ]:
        assert_same_rows(history.sites_per_state(df, key), [("S", site_count)])
        assert_same_rows(history.global_mean(df, site_key=key), [(mean,)])
        assert_same_rows(
            history.state_avg_aqi(df, key), [("S", mean, None, None, None)]
        )


def test_composite_keys_distinguish_same_place_name_across_states(spark):
    df = make_daily_df(
        spark,
        [
            {"state": state, "no2_hour_max": aqi, **dict.fromkeys(AQI_COLUMNS, aqi)}
            for state, aqi in [("A", 1), ("B", 5), ("A", 1), ("B", 7)]
        ],
    )
    top_city_df = history.top_cities(df, "co", 1, SITE_KEY, CITY_KEY)
    assert_same_rows(top_city_df, [("B", "Town", 6.0)])
    winter_df = history.winter_combined_aqi(df, by=CITY_KEY)
    assert_same_rows(winter_df, [("A", "Town", 4.0), ("B", "Town", 24.0)])
    volatility_df = history.city_volatility_rank(df, by=CITY_KEY).select(
        "state", "rank_no2"
    )
    assert_same_rows(volatility_df, [("B", 1), ("A", 2)])
    hours_df = history.peak_hour_by_county(df, ["state", "county"]).select(
        "state", "no2_hour_max"
    )
    assert_same_rows(hours_df, [("A", 1.0), ("B", 5.0)])


def test_top_cities_returns_top_five_excluding_rural_and_null(spark):
    cities = [*((f"City {aqi}", aqi) for aqi in range(1, 8)), (RURAL, 99), (None, 98)]
    df = make_daily_df(spark, [{"city": city, "o3_aqi": aqi} for city, aqi in cities])
    assert [row.o3_aqi for row in history.top_cities(df).collect()] == [7, 6, 5, 4, 3]


def test_peak_hour_breaks_ties_by_earliest_and_allows_null_mode(spark):
    df = make_daily_df(
        spark, [{"no2_hour_max": hour} for hour in (5, 5, None, None, 3, 3, 9)]
    )
    assert history.peak_hour_by_county(df).first()[:5] == ("C", 3.0, 2, None, 7)


def test_volatility_is_mean_of_non_null_stddevs(spark):
    values = [("X", 1), ("X", 3), ("X", 5), ("Y", 9), ("Z", None)]
    df = make_daily_df(spark, [{"city": city, "no2_aqi": aqi} for city, aqi in values])
    assert_same_rows(
        history.city_volatility_rank(df).select("city", "avg_stddev_no2", "rank_no2"),
        [("X", (math.sqrt(2) + 2) / 2, 1), ("Y", None, 2)],
    )


@pytest.mark.parametrize("first", [1e15, math.inf, math.nan])
def test_rolling_stddev_is_unaffected_by_values_outside_window_frame(spark, first):
    df = make_daily_df(spark, [{"no2_aqi": aqi} for aqi in [first] + [0.1] * 30])
    stddev_by_date = dict(
        history.rolling_stddev(df).select("date_local", "stddev_no2").collect()
    )
    assert day(0) not in stddev_by_date
    assert math.isnan(stddev_by_date[day(29)]) != math.isfinite(first)
    assert stddev_by_date[day(30)] == 0


def test_trend_requires_two_rows_and_slope_requires_two_dates(spark):
    values = [
        ("X", 0, 10),
        ("X", 1, 12),
        ("X", 2, 14),
        ("Y", 0, 1),
        ("Z", 0, 1),
        ("Z", 0, 2),
    ]
    df = make_daily_df(
        spark, [{"state": s, "date_local": day(d), "no2_aqi": v} for s, d, v in values]
    )
    assert_same_rows(history.state_trend(df), [("X", 2.0, 1), ("Z", None, 2)])


def test_tied_trends_rank_by_state_regardless_of_partitioning(spark):
    states = [f"State {i:02}" for i in range(20)]
    rows = [
        {"state": state, "date_local": day(n), "no2_aqi": n * n % 17 / 3}
        for state in states
        for n in range(50)
    ]
    ranked_df = history.state_trend(make_daily_df(spark, rows).repartition(7)).orderBy(
        "rank"
    )
    assert [row.state for row in ranked_df.collect()] == states


def test_year_over_year_change_is_null_when_previous_year_is_missing(spark):
    values = [(2018, 0), (2019, 10), (2020, 15), (2022, 30)]
    df = make_daily_df(
        spark, [{"date_local": date(year, 5, 1), "co_aqi": aqi} for year, aqi in values]
    )
    assert_same_rows(
        patterns.year_over_year_change(df).select("year", "change", "change_pct"),
        [(2018, None, None), (2019, 10.0, None), (2020, 5.0, 50.0), (2022, None, None)],
    )


def test_episodes_span_year_boundary_and_end_at_clean_or_missing_day(spark):
    values = [(-2, 120), (-1, 150), (0, 150), (1, 100), (2, 101), (4, 101)]
    df = make_daily_df(
        spark, [{"date_local": day(offset), "o3_aqi": aqi} for offset, aqi in values]
    )
    expected = [("S", "Town", day(-2), day(0), 3, 150.0, day(-1))]
    assert_same_rows(exceedances.pollution_episodes(df), expected)


def test_completeness_splits_outages_by_year_and_includes_empty_years(spark):
    df = make_daily_df(
        spark, [{"date_local": d} for d in (date(2019, 12, 29), date(2021, 1, 4))]
    )
    assert_same_rows(
        coverage.site_completeness(df).drop(*SITE_KEY),
        [(2019, 3, 1, 1 / 3, 2), (2020, 366, 0, 0.0, 366), (2021, 4, 1, 0.25, 3)],
    )


def test_interpolates_only_gaps_up_to_five_days(spark):
    df = make_daily_df(
        spark, [{"date_local": day(n), "no2_aqi": 2 * n} for n in (0, 6, 13)]
    )
    assert_same_rows(
        coverage.fill_short_gaps(df).drop(*SITE_KEY),
        [(day(n), 2.0 * n, n not in (0, 6, 13)) for n in (*range(7), 13)],
    )


def test_reverting_to_previous_address_creates_new_version(spark):
    df = make_daily_df(
        spark, [{"address": address} for address in ("A", "A", None, "B", "A")]
    )
    assert_same_rows(
        stations.site_address_history(df).drop(*SITE_KEY),
        [
            (1, "A", day(0), day(3), 2),
            (2, "B", day(3), day(4), 1),
            (3, "A", day(4), None, 1),
        ],
    )


def test_invalid_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    faults = [
        {},
        {"no2_mean": 9, "no2_hour_max": 24, "co_aqi": -1},
        {"o3_mean": -math.inf},
    ]
    rows = make_daily_rows(
        {**dict.fromkeys(MEASURE_COLUMNS, 1), **fault} for fault in faults
    )
    readings.check_measures(
        spark,
        add_parquet_file(tmp_path / "in", rows, DAILY_SCHEMA),
        str(tmp_path / "review"),
    )
    review_df = spark.read.parquet(str(tmp_path / "review"))
    assert review_df.columns == [*DAILY_SCHEMA.names, "pollutant", "broken_rules"]
    assert_same_rows(
        review_df.select("date_local", "pollutant", "broken_rules"),
        [
            (day(1), "no2", ["mean_above_max", "bad_hour"]),
            (day(1), "co", ["negative"]),
            (day(2), "o3", ["not_finite"]),
        ],
    )
