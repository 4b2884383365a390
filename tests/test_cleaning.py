"""Tests for the data that the cleaning jobs persist, beyond the rows they return."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumeline.cleaning import jobs, queries
from plumeline.cleaning.daily import clean_daily, with_verdicts
from plumeline.cleaning.deliveries import yearly_table
from plumeline.errors import RowsLostError
from plumeline.plans import batch_path
from plumeline.schemas import DAILY_SCHEMA, RAW_COLUMNS, TABLE_SCHEMAS
from plumeline.sources.datasets import preview, read_clean, read_history, table_path
from tests.builders import (
    add_parquet_file,
    make_csv_text,
    make_daily_df,
    make_daily_rows,
    day,
    make_raw_df,
    make_raw_rows,
    write_files,
)
from tests.compare import assert_same_rows, assert_same_table, collect_rows

# One valid row followed by three synthetic invalid rows.
FAULTY_ROWS = [
    {},
    {"co_aqi": ""},
    {"co_aqi": "abc"},
    {"date_local": "2020-02-30", "co_aqi": " "},
]


def delivery(path, rows):
    return add_parquet_file(
        path.with_suffix(".parquet"), make_raw_rows(rows), TABLE_SCHEMAS["daily_raw"]
    )


def test_completeness_is_checked_before_casting(spark):
    cleaned_df = clean_daily(make_raw_df(spark, FAULTY_ROWS)).select(
        "date_local", "co_aqi"
    )
    assert_same_rows(cleaned_df, [(day(0), 1.0), (day(0), None), (None, None)])


def test_csv_and_parquet_inputs_produce_same_clean_table(spark, given_dir, tmp_path):
    raw_rows = pq.read_table(table_path(given_dir, "daily_raw")).to_pylist()
    files = {
        "a.csv": make_csv_text(raw_rows[::2]),
        "late/b.csv": make_csv_text(raw_rows[1::2], RAW_COLUMNS[::-1]),
    }
    source = write_files(tmp_path / "raw", files)
    output = str(tmp_path / "clean")
    jobs.clean_delivery(spark, source, output)
    cleaned_df = jobs.clean_delivery(spark, source, output)
    assert_same_table(cleaned_df, queries.clean_daily(spark, given_dir))


def test_strict_cleaning_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    jobs.clean_delivery_strictly(
        spark, delivery(tmp_path / "in", FAULTY_ROWS), clean_path, quarantine_path
    )
    assert spark.read.parquet(clean_path).columns == DAILY_SCHEMA.names
    assert_same_rows(spark.read.parquet(clean_path).select("co_aqi"), [(1.0,)])
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("verdict", "co_aqi"),
        [("incomplete", ""), ("bad_number", "abc"), ("bad_date", " ")],
    )


def test_strict_cleaning_raises_on_lost_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "with_verdicts", lambda df: with_verdicts(df.limit(3)))
    source = delivery(tmp_path / "in", FAULTY_ROWS)
    with pytest.raises(RowsLostError, match="4 lines, but 3"):
        jobs.clean_delivery_strictly(
            spark, source, str(tmp_path / "a"), str(tmp_path / "b")
        )


def test_store_by_year_overwrites_existing_rows(spark, data_dir, tmp_path):
    older_source = add_parquet_file(
        tmp_path / "older", make_daily_rows([{}]), DAILY_SCHEMA
    )
    output = str(tmp_path / "by-year")
    for source in (older_source, table_path(data_dir, "daily_history")):
        jobs.store_by_year(spark, source, output)
    assert_same_table(read_clean(spark, output), read_history(spark, data_dir))


def test_reading_one_year_prunes_other_partitions(spark, tmp_path):
    table = yearly_table(spark, str(tmp_path))
    table.replace(
        make_daily_df(
            spark, [{}, {"date_local": date(2021, 5, 5)}, {"date_local": None}]
        )
    )
    for path in tmp_path.glob("year=*/*.parquet"):
        if path.parent.name != "year=2021":
            # Corrupted on purpose: opening this file would fail the read.
            path.write_bytes(b"made-up damage")
    assert_same_rows(table.read({2021}).select("date_local"), [(date(2021, 5, 5),)])


def test_merge_replaces_whole_site_days_and_is_idempotent(spark, tmp_path):
    history_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "quarantine")
    existing_rows = [
        {"date_local": dt, "no2_aqi": 50}
        for dt in (day(0), day(0), day(1), day(100), None)
    ]
    jobs.load_history(
        spark,
        add_parquet_file(
            tmp_path / "clean", make_daily_rows(existing_rows), DAILY_SCHEMA
        ),
        history_path,
    )
    april_files = set((tmp_path / "history").glob("month_start=2020-04-01/*"))

    def merge(source):
        merged_df = jobs.merge_delivery(spark, source, history_path, quarantine_path)
        return merged_df.select("date_local", "no2_aqi", "change")

    new_day = {"date_local": "2020-02-01"}
    first_delivery = delivery(
        tmp_path / "first", [{"no2_aqi": "n/a"}, new_day, new_day, {"county": ""}]
    )
    unchanged_rows = [(dt, 50.0, "kept") for dt in (day(1), day(100), None)]
    for _ in range(2):
        changed_rows = [(day(0), None, "updated"), *[(day(31), 1.0, "inserted")] * 2]
        assert_same_rows(merge(first_delivery), unchanged_rows + changed_rows)
        assert_same_rows(
            spark.read.parquet(quarantine_path).select("county"), [(None,)]
        )

    second_delivery = delivery(tmp_path / "second", [{**new_day, "no2_aqi": "2"}])
    assert_same_rows(
        merge(second_delivery),
        [*unchanged_rows, (day(0), None, "kept"), (day(31), 2.0, "updated")],
    )
    assert april_files and all(path.exists() for path in april_files)


def test_deliveries_at_same_path_are_identified_by_content(spark, tmp_path):
    history_path, quarantine_path, report_path = (
        str(tmp_path / name) for name in ("history", "bad", "report")
    )
    clean_path = add_parquet_file(
        tmp_path / "clean", make_daily_rows([{}]), DAILY_SCHEMA
    )
    jobs.load_history(spark, clean_path, history_path)
    batch_path.store_monthly_peaks(spark, clean_path, report_path)

    source = str(tmp_path / "incoming.parquet")
    for dt in (day(40), day(40), day(70), day(70)):
        make_raw_df(spark, [{"date_local": str(dt)}]).write.parquet(source, "overwrite")
        changed_df = jobs.merge_delivery(
            spark, source, history_path, quarantine_path
        ).filter("change != 'kept'")
        assert_same_rows(changed_df.select("date_local", "change"), [(dt, "inserted")])
        peaks_df = batch_path.refresh_monthly_peaks(
            spark, source, history_path, quarantine_path, report_path
        )
        assert_same_rows(peaks_df.filter("refreshed").select("month"), [(dt.month,)])


def test_wrong_delivery_format_raises_instead_of_reading_as_empty(spark, tmp_path):
    source = add_parquet_file(
        tmp_path / "repaired", make_raw_rows([{}]), TABLE_SCHEMAS["daily_raw"]
    )
    output = str(tmp_path / "clean")
    assert jobs.clean_delivery(spark, f"parquet:{source}", output).count() == 1
    with pytest.raises(ValueError, match="no CSV file"):
        jobs.clean_delivery(spark, source, output)
    assert read_clean(spark, output).count() == 1


def test_preview_returns_twenty_unmodified_rows(spark, given_dir):
    preview_counts = Counter(
        map(repr, collect_rows(queries.preview_rows(spark, given_dir)))
    )
    assert preview_counts.total() == 20
    assert preview_counts <= Counter(
        map(repr, collect_rows(read_history(spark, given_dir)))
    )


def test_preview_prints_untruncated_text_only_on_request(spark, capsys):
    df = make_daily_df(spark, [{"address": "long " * 50}])
    preview(df)
    assert capsys.readouterr().out == ""
    preview(df, show=True)
    assert "long " * 50 in capsys.readouterr().out


def test_row_ids_are_unique_and_other_columns_are_unchanged(spark, data_dir):
    with_ids_df = queries.assign_row_ids(spark, data_dir)
    valid_ids_df = with_ids_df.filter(F.col("row_id") >= 0).select("row_id")
    assert valid_ids_df.distinct().count() == with_ids_df.count()
    assert_same_table(with_ids_df.drop("row_id"), read_history(spark, data_dir))
