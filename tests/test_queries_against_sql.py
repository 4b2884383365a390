"""Check that queries with a SQL equivalent match the DuckDB result exactly."""

import pytest

from plumeline.cleaning import queries as cleaning
from plumeline.counters import queries as counters
from plumeline.models import queries as models
from plumeline.plans import queries as plans
from plumeline.quality import queries as quality
from plumeline.reports import queries as reports
from plumeline.sqltext import load_sql
from plumeline.streaming import queries as streaming
from tests.compare import assert_same_table, run_sql

QUERIES_BY_SQL_FILE = {
    "cleaning/clean_daily": cleaning.clean_daily,
    "cleaning/clean_daily_strict": cleaning.clean_daily_strict,
    "cleaning/merged_history": cleaning.upsert_daily_delivery,
    "cleaning/pollutant_long_table": cleaning.pollutant_long_table,
    "cleaning/yearly_control_totals": cleaning.write_clean_by_year,
    "counters/counter_snapshots": counters.counter_snapshots,
    "counters/counter_totals": counters.counter_totals,
    "counters/counters_converged": counters.counters_converged,
    "counters/merge_counters": counters.merge_counters,
    "models/weather_features": models.assemble_features,
    "plans/refreshed_monthly_peaks": plans.refresh_monthly_peaks,
    "plans/report_sizes": plans.report_suite,
    "plans/route_totals": plans.live_fan_out,
    "quality/fill_short_gaps": quality.fill_short_gaps,
    "quality/late_message_losses": quality.late_message_losses,
    "quality/location_coverage": quality.location_coverage,
    "quality/one_per_site_day": quality.one_per_site_day,
    "quality/polling_efficiency": quality.polling_efficiency,
    "quality/raw_column_profile": quality.raw_column_profile,
    "quality/rule_counts": quality.measure_rule_checks,
    "quality/site_address_history": quality.site_address_history,
    "quality/site_completeness": quality.site_completeness,
    "quality/site_identity_groups": quality.site_identity_groups,
    "quality/site_redundancy": quality.site_redundancy,
    "quality/stuck_sensor_runs": quality.stuck_sensor_runs,
    "reports/city_volatility_rank": reports.city_volatility_rank,
    "reports/county_aqi_category_days": reports.county_aqi_category_days,
    "reports/frequent_alert_cities": reports.approx_frequent_alert_cities,
    "reports/global_mean": reports.global_mean,
    "reports/global_means_full_key": reports.global_means_full_key,
    "reports/monthly_peak_trend": reports.monthly_peak_trend,
    "reports/ozone_three_year_peaks": reports.ozone_three_year_peaks,
    "reports/peak_hour_by_county": reports.peak_hour_by_county,
    "reports/peak_hour_profile": reports.peak_hour_profile,
    "reports/place_rollup": reports.place_rollup,
    "reports/pollutant_correlations": reports.pollutant_correlations,
    "reports/pollution_episodes": reports.pollution_episodes,
    "reports/pollution_rose": reports.pollution_rose,
    "reports/rolling_30_day_stats": reports.rolling_30_day_stats,
    "reports/rolling_stddev": reports.rolling_stddev,
    "reports/seasonal_anomalies": reports.seasonal_anomalies,
    "reports/seasonal_rank": reports.seasonal_rank,
    "reports/site_slopes": reports.site_slopes,
    "reports/sites_per_state": reports.sites_per_state,
    "reports/sites_per_state_full_key": reports.sites_per_state_full_key,
    "reports/state_avg_aqi": reports.state_avg_aqi,
    "reports/state_avg_aqi_full_key": reports.state_avg_aqi_full_key,
    "reports/state_trend": reports.state_trend,
    "reports/top_cities": reports.top_cities,
    "reports/top_cities_full_key": reports.top_cities_full_key,
    "reports/unhealthy_readings_by_county": reports.join_pollutant_reports,
    "reports/weekend_effect": reports.weekend_effect,
    "reports/winter_city_rank": reports.winter_city_rank,
    "reports/winter_combined_aqi": reports.winter_combined_aqi,
    "reports/year_over_year_change": reports.year_over_year_change,
    "streaming/above_history": streaming.stream_above_history,
    "streaming/answer_verdicts": streaming.quarantine_failed_messages,
    "streaming/aqi_alerts": streaming.aqi_alerts,
    "streaming/aqi_jumps": streaming.stream_aqi_jumps,
    "streaming/clean_observations": streaming.clean_observations,
    "streaming/feed_archive": streaming.archive_feed,
    "streaming/feed_health": streaming.stream_feed_health,
    "streaming/fire_weather": streaming.stream_dry_wind_join,
    "streaming/first_arrivals": streaming.stream_dedupe_readings,
    "streaming/heat_alerts": streaming.heat_alerts,
    "streaming/hot_spells": streaming.stream_heat_sessions,
    "streaming/latest_conditions": streaming.stream_latest_conditions,
    "streaming/leaderboards": streaming.stream_hourly_top_cities,
    "streaming/low_humidity_alerts": streaming.low_humidity_alerts,
    "streaming/replayed_messages": streaming.to_messages,
    "streaming/silences": streaming.stream_silent_cities,
    "streaming/sliding_aqi": streaming.stream_sliding_aqi,
    "streaming/strong_wind_alerts": streaming.strong_wind_alerts,
    "streaming/windowed_avg_aqi": streaming.windowed_avg_aqi,
}

# Queries whose execution plan depends on table size.
SIZE_DEPENDENT_QUERIES = [
    "counters/counter_snapshots",
    "quality/one_per_site_day",
    "quality/site_identity_groups",
    "reports/city_volatility_rank",
    "reports/rolling_stddev",
    "reports/state_trend",
    "reports/winter_city_rank",
    "streaming/above_history",
]


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql(spark, data_dir, as_if_huge, name):
    assert_same_table(
        QUERIES_BY_SQL_FILE[name](spark, data_dir), run_sql(data_dir, load_sql(name))
    )
