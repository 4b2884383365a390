"""Tests for large-table physical plans: one column-pruned scan, reduced before any shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from plumeline.cleaning.daily import clean_daily
from plumeline.quality import coverage, readings, stations
from plumeline.reports import estimates, exceedances, history, patterns, places
from plumeline.sources.datasets import read_history, read_table
from plumeline.streaming import alerts, codec

# Maximum number of shuffles allowed for each analysis of the daily table.
EXPECTED_SHUFFLE_COUNTS = {
    history.sites_per_state: 2,
    history.global_mean: 3,
    history.top_cities: 3,
    history.state_avg_aqi: 2,
    history.winter_combined_aqi: 2,
    history.monthly_peak_trend: 1,
    history.peak_hour_by_county: 2,
    history.seasonal_rank: 2,
    places.sites_per_state_full_key: 3,
    places.global_means_full_key: 3,
    places.top_cities_full_key: 4,
    places.state_avg_aqi_full_key: 2,
    places.place_rollup: 3,
    places.county_aqi_category_days: 2,
    patterns.peak_hour_profile: 2,
    patterns.year_over_year_change: 2,
    patterns.pollutant_correlations: 1,
    patterns.site_slopes: 1,
    exceedances.rolling_30_day_stats: 2,
    exceedances.unhealthy_readings_by_county: 1,
    exceedances.pollution_episodes: 2,
    exceedances.ozone_three_year_peaks: 3,
    exceedances.seasonal_anomalies: 2,
    estimates.site_day_sketches: 1,
    estimates.aqi_percentiles: 1,
    readings.one_per_site_day: 2,
    readings.rule_counts: 1,
    readings.stuck_sensor_runs: 2,
    coverage.site_completeness: 2,
    coverage.fill_short_gaps: 2,
    stations.site_address_history: 2,
    alerts.city_baselines: 2,
}


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 9999,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis", EXPECTED_SHUFFLE_COUNTS, ids=lambda analysis: analysis.__name__
)
def test_analysis_scans_once_and_reduces_before_first_shuffle(
    spark, given_dir, plan_of, analysis
):
    plan = plan_of(analysis(read_history(spark, given_dir)))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[analysis]
    assert not re.search("Python|Pandas|Arrow|Join|Cartesian", plan)
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert re.search(r"Aggregate\(|WindowGroupLimit .* Partial", before_first_shuffle)


def test_scan_prunes_columns_and_pushes_down_filters(spark, given_dir, plan_of):
    plan = plan_of(history.top_cities(read_history(spark, given_dir)))
    assert (
        "ReadSchema: struct<site_num:string,city:string,date_local:date,o3_aqi:double>"
        in plan
    )
    assert "Not(EqualTo(city,Not in a city))" in plan
    assert "TakeOrderedAndProject" in plan


def test_cleaning_avoids_shuffle_and_pushes_down_filters(spark, given_dir, plan_of):
    plan = plan_of(clean_daily(read_table(spark, given_dir, "daily_raw")))
    assert "Exchange" not in plan
    assert "IsNotNull(co_aqi)" in plan
    assert "units" not in plan


def test_sliced_window_uses_one_scan_and_one_shuffle(
    spark, given_dir, plan_of, as_if_huge
):
    plan = plan_of(history.rolling_stddev(read_history(spark, given_dir)))
    assert "_slice" in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_filtered_messages_are_parsed_once(spark, given_dir, plan_of):
    records_df = codec.flatten_responses(read_table(spark, given_dir, "api_messages"))
    plan = plan_of(records_df.where(alerts.HEAT.fires() & F.isnotnull("city")))
    assert plan.count("StructField(tp,") == plan.count("Generate") == 1
    assert "lambdafunction" not in plan
    assert "aqicn" not in plan
