"""Tests for stopping, resuming and rerunning the end-to-end pipelines."""

import json

import pytest

from plumeline.cleaning.jobs import load_history
from plumeline.plans import batch_path, live_path
from plumeline.plans.report_suite import run_reports
from plumeline.reports.publishing import REPORTS, Report
from plumeline.schemas import DAILY_SCHEMA, MESSAGE_SCHEMA, RAW_COLUMNS, TABLE_SCHEMAS
from tests.builders import (
    add_parquet_file,
    at,
    make_csv_text,
    make_daily_rows,
    day,
    make_message_rows,
    make_raw_rows,
    write_files,
)
from tests.compare import assert_same_rows

REPORT_NAMES = [report.name for report in REPORTS]


def test_batch_path_ingests_files_incrementally(spark, tmp_path):
    def run_pipeline(files):
        drop_dir = write_files(tmp_path / "drop", files)
        report_df = batch_path.files_to_state_report(
            spark, drop_dir, str(tmp_path / "lake"), str(tmp_path / "report")
        )
        return report_df.select("state", "site_days", "avg_no2_aqi")

    def make_csv(date, aqi, columns=RAW_COLUMNS):
        return make_csv_text(
            make_raw_rows([{"date_local": date, "no2_aqi": aqi}] * 2), columns
        )

    assert_same_rows(
        run_pipeline({"a.csv": make_csv("2020-01-01", "10")}), [("S", 1, 10.0)]
    )
    new_files = {
        "_b.csv": make_csv("2020-01-02", "20", RAW_COLUMNS[::-1]),
        "resent/a.csv": make_csv("2020-01-03", "99"),
        "lacking.csv": make_csv("2020-01-04", "99", RAW_COLUMNS[:-1]),
    }
    for files in (new_files, {}):
        assert_same_rows(run_pipeline(files), [("S", 2, 15.0)])


def test_refresh_does_not_read_unaffected_month_partitions(spark, tmp_path):
    history_path, quarantine_path, report_path = (
        str(tmp_path / name) for name in ("history", "bad", "report")
    )
    existing_rows = [
        {"date_local": d, "no2_day_max": 9} for d in (day(0), day(1), day(40), None)
    ]
    clean_path = add_parquet_file(
        tmp_path / "clean", make_daily_rows(existing_rows), DAILY_SCHEMA
    )
    load_history(spark, clean_path, history_path)
    batch_path.store_monthly_peaks(spark, clean_path, report_path)
    for february_file in tmp_path.glob("history/month_start=2020-02-01/*.parquet"):
        # Corrupted on purpose: opening this file would fail the refresh.
        february_file.write_bytes(b"made-up damage")

    raw_rows = make_raw_rows([{}, {"date_local": "2031-07-07"}])
    delivery_path = add_parquet_file(
        tmp_path / "delivery.parquet", raw_rows, TABLE_SCHEMAS["daily_raw"]
    )
    for _ in range(2):
        peaks_df = batch_path.refresh_monthly_peaks(
            spark, delivery_path, history_path, quarantine_path, report_path
        )
        assert_same_rows(
            peaks_df.select("year", "month", "no2_day_max", "refreshed"),
            [
                (2020, 1, 5.0, True),
                (2020, 2, 9.0, False),
                (2031, 7, 1.0, True),
                (None, None, 9.0, False),
            ],
        )


def test_one_live_route_can_be_restarted_while_the_others_run(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("raw", "clean", "routes", "checkpoints")]

    def publish_message(hour):
        current = {
            "pollution": {"ts": at(hour).isoformat(), "aqius": 20},
            "weather": {"tp": 40, "hu": 5, "ws": 16},
        }
        payload = json.dumps({"data": {"state": "S", "current": current}})
        add_parquet_file(
            tmp_path / "raw", make_message_rows([payload], hour), MESSAGE_SCHEMA
        )

    def process_and_count_rows():
        for query in active_queries.values():
            query.processAllAvailable()
        summary_df = live_path.summarize_routes(spark, paths[2])
        return dict(summary_df.select("route", "row_count").collect())

    publish_message(1)
    active_queries = live_path.start_live_path(spark, *paths, every="100 milliseconds")
    try:
        other_routes = ["aqi", "low_humidity", "strong_wind"]
        assert process_and_count_rows() == {**dict.fromkeys(other_routes, 1), "heat": 1}
        active_queries.pop("heat").stop()
        publish_message(2)
        assert process_and_count_rows() == {
            **dict.fromkeys(other_routes, 2),
            "heat": 1,
            "window": 1,
        }
        active_queries |= live_path.start_live_path(
            spark, *paths, ["heat"], "100 milliseconds"
        )
        assert process_and_count_rows() == {
            **dict.fromkeys(other_routes, 2),
            "heat": 2,
            "window": 1,
        }
    finally:
        for query in active_queries.values():
            query.stop()
