"""CLI that exposes each job and analysis as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline import catalog, schemas
from plumeline.cleaning import jobs as cleaning
from plumeline.counters import grow_only
from plumeline.models import aqi_imputation, ozone_forecast, site_types, trends, weather
from plumeline.plans import batch_path, live_path, report_suite
from plumeline.quality import coverage, drift, stations
from plumeline.quality import feed as feed_quality
from plumeline.quality import readings as quality
from plumeline.reports import estimates, exceedances, history, patterns, places, smog
from plumeline.reports.publishing import REPORTS, Report
from plumeline.session import get_session
from plumeline.sources import datasets, landing, poller
from plumeline.sources.stores import Store
from plumeline.sources.topics import open_topic
from plumeline.streaming import (
    alerts,
    feed,
    readings,
    results,
    sessions,
    spikes,
    windows,
)
from plumeline.streaming.running import await_all

# Jobs take the locations of their inputs and outputs.
JOBS: dict[str, Callable | Report] = {
    "query": catalog.run_query,
    "land-files": landing.land_files,
    "clean": cleaning.clean_delivery,
    "clean-strictly": cleaning.clean_delivery_strictly,
    "long-table": cleaning.store_long_table,
    "store-by-year": cleaning.store_by_year,
    "load-history": cleaning.load_history,
    "merge-delivery": cleaning.merge_delivery,
    "preview": datasets.preview_table,
    **{report.name.replace("_", "-"): report for report in REPORTS},
    "report-suite": report_suite.run_reports,
    "files-to-state-report": batch_path.files_to_state_report,
    "store-monthly-peaks": batch_path.store_monthly_peaks,
    "refresh-monthly-peaks": batch_path.refresh_monthly_peaks,
    "estimate-site-days": estimates.estimate_site_days,
    "check-measures": quality.check_measures,
    "address-history": stations.store_address_history,
    "forecast-ozone": ozone_forecast.forecast_ozone,
    "classify-pollutant": weather.classify_pollutant,
    "impute-aqi": aqi_imputation.impute_aqi,
    "cluster-sites": site_types.cluster_sites,
    "assign-sites": site_types.assign_sites,
    "merge-counters": grow_only.merge_reports,
    "poll": poller.poll_service,
    "replay": feed.replay_observations,
    "store-baselines": alerts.store_baselines,
    "live-path": live_path.start_live_path,
    "clean-feed": feed.start_cleaner,
    "quarantine-feed": feed.start_quarantining_cleaner,
    "subscribe": feed.start_subscriber,
    "archive-feed": feed.start_archive,
    "log-observations": feed.start_observation_log,
    "replay-stream": feed.start_replay,
    **{f"{rule.name.replace('_', '-')}-alerts": rule.start for rule in alerts.ALERTS},
    "above-history": alerts.start_above_history,
    "window-averages": windows.start_window_averages,
    "sliding-aqi": windows.start_sliding_aqi,
    "active-cities": windows.start_active_cities,
    "feed-health": windows.start_feed_health,
    "dedupe-readings": readings.start_deduplication,
    "latest-conditions": readings.start_latest_conditions,
    "leaderboards": readings.start_leaderboards,
    "aqi-jumps": spikes.start_aqi_jumps,
    "fire-weather": spikes.start_fire_weather,
    "hot-spells": sessions.start_hot_spells,
    "silent-cities": sessions.start_silence_watch,
    "current-rows": results.current_rows,
}

# Analyses take DataFrames. The CLI loads their inputs and optionally writes the result.
ANALYSES = (
    history.rolling_stddev,
    places.sites_per_state_full_key,
    places.global_means_full_key,
    places.top_cities_full_key,
    places.state_avg_aqi_full_key,
    places.winter_city_rank,
    places.place_rollup,
    places.county_aqi_category_days,
    patterns.peak_hour_profile,
    patterns.weekend_effect,
    patterns.year_over_year_change,
    patterns.pollutant_correlations,
    patterns.site_slopes,
    patterns.pollution_rose,
    exceedances.rolling_30_day_stats,
    exceedances.unhealthy_readings_by_county,
    exceedances.pollution_episodes,
    exceedances.ozone_three_year_peaks,
    exceedances.seasonal_anomalies,
    estimates.aqi_percentiles,
    estimates.frequent_alert_cities,
    smog.smog_regions,
    quality.raw_column_profile,
    quality.one_per_site_day,
    quality.stuck_sensor_runs,
    coverage.site_completeness,
    coverage.fill_short_gaps,
    coverage.location_coverage,
    coverage.site_redundancy,
    feed_quality.polling_efficiency,
    feed_quality.late_message_losses,
    stations.site_identity_groups,
    drift.drifting_sensors,
    trends.robust_state_trend,
    trends.network_adjusted_trend,
    trends.seasonal_trend_model,
    weather.aqi_on_weather,
    grow_only.counter_snapshots,
    grow_only.counter_totals,
    grow_only.counters_converged,
)

COMMANDS = {
    **JOBS,
    **{analysis.__name__.replace("_", "-"): analysis for analysis in ANALYSES},
}


def _store_reader(schema: StructType) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, location: Store.at(location).read_input(spark, schema)


# Readers for analysis inputs, keyed by parameter name.
_READERS = {
    "daily": datasets.read_clean,
    "raw": cleaning.read_delivery,
    "messages": lambda spark, location: open_topic(location).read(spark),
    "observations": _store_reader(schemas.OBSERVATION_SCHEMA),
    "locations": _store_reader(schemas.LOCATION_SCHEMA),
    "increments": _store_reader(schemas.COUNTER_INCREMENT_SCHEMA),
    "reports": _store_reader(schemas.COUNTER_REPORT_SCHEMA),
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Option converters, keyed by parameter type. Other types get no option, except for boolean flags.
_CONVERTERS = {
    str: str,
    DataFrame: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming queries or print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    rows_to_show = options.pop("show", 0)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plumeline").setLevel(logging.INFO)
    result = _run(COMMANDS[name], get_session(f"plumeline {name}"), options)
    if isinstance(result, StreamingQuery):
        await_all([result])
    elif isinstance(result, Mapping):
        await_all(result.values())
    elif rows_to_show:
        datasets.preview(result, rows_to_show, show=True)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumeline", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        function = command.build if isinstance(command, Report) else command
        doc = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        parameters = list(signature.parameters.values())
        if isinstance(command, Report):
            parameters[:1] = inspect.signature(command.publish).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        if command in ANALYSES:
            subparser.add_argument("--output", help="where to store the result")
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print; default: 20"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, nargs = parameter.annotation, None
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) in (Sequence, tuple):
        arg_type, nargs = get_args(arg_type)[0], (
            len(get_args(arg_type)) if get_origin(arg_type) is tuple else "+"
        )
    flag = f"--{parameter.name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=argparse.SUPPRESS
        )
    if arg_type not in _CONVERTERS:
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=_CONVERTERS[arg_type],
        nargs=nargs,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or not parameter.default
            else f"default: {parameter.default}"
        ),
    )


def _run(
    command: Callable | Report, spark: SparkSession, options: dict[str, Any]
) -> Any:
    if isinstance(command, Report):
        return command.publish(spark, **options)
    if command not in ANALYSES:
        return command(spark, **options)
    output = options.pop("output")
    tables = {
        name: _READERS[name](spark, options[name]) for name in options.keys() & _READERS
    }
    result = command(**options | tables)
    return Store.at(output).replace(result) if output else result
