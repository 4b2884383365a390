"""Tests for reading CSV files with per-file headers. The malformed lines are synthetic."""

import csv
import io
import re

import pyarrow as pa
import pytest

from plumeline.schemas import RAW_COLUMNS
from plumeline.settings import MAX_BROADCAST_ROWS
from plumeline.sources import listing
from plumeline.sources.raw_csv import read_raw_csv
from tests.builders import write_files
from tests.compare import assert_same_rows


def read(spark, folder, files):
    raw_df = read_raw_csv(spark, write_files(folder, files))
    assert raw_df.columns == ["file_path", *RAW_COLUMNS]
    return raw_df.select("file_path", "state", "no2_1st_max_value")


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": "State,NO2 1st Max Value\nA,1\n",
        "x/y/z/deep/a.csv": '\ufeff"no2 1st max value",Remark,STATE\r\n2,why,B',
        "lacking.csv": "County,State\nC,D\n",
    }
    expected = [
        ("a.csv", "A", "1"),
        ("x/y/z/deep/a.csv", "B", "2"),
        ("lacking.csv", "D", None),
    ]
    assert_same_rows(read(spark, tmp_path, files), expected)


def test_filters_input_by_file_name_only(spark, tmp_path):
    included = ["_a.csv", ".git/a.csv", "_tmp/a.csv", "state=X/a.csv", "d.csv/a.csv"]
    included += ["a b+%20[1]:é*.csv"]
    ignored = [".a.csv", "a.csv.tmp", "a.CSV", "notes.txt"]
    files = dict.fromkeys(included + ignored, "State\nS\n") | {
        "empty.csv": "",
        "head.csv": "State",
    }
    assert_same_rows(
        read(spark, tmp_path / "my drop%", files), [(p, "S", None) for p in included]
    )


def test_parses_malformed_and_edge_case_lines(spark, tmp_path):
    cases = {
        "short": ("short", None),
        "a,b,c,d": ("a", "b"),
        ",": (None, None),
        " ": (" ", None),
        " a , 1 ": (" a ", " 1 "),
        '"a, ""b""",""': ('a, "b"', None),
        '5" pipe,"\\"': ('5" pipe', "\\"),
        '"open,1': ('"open', "1"),
        '#x,""""': ("#x", '"'),
        "State,NO2 1st Max Value": ("State", "NO2 1st Max Value"),
        '"' + '""' * 50_000 + '",1': ('"' * 50_000, "1"),
    }
    text = "State,NO2 1st Max Value\n" + "\r\n\r\n\n".join([*cases, "short"])
    expected = [("f.csv", *fields) for fields in [*cases.values(), cases["short"]]]
    assert_same_rows(read(spark, tmp_path, {"f.csv": text}), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 24, 25, 26, 1000])
def test_reads_each_line_once_across_split_boundaries(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    configure({"spark.sql.files.maxPartitionNum": 16})
    rows = [("ñ," * (i % 9) + "x", str(i)) for i in range(60)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("State", "NO2 1st Max Value"), *rows])
    df = read(spark, tmp_path, {"f.csv": buffer.getvalue()})
    assert_same_rows(df, [("f.csv", *row) for row in rows])


def test_ordinary_files_use_native_scan_without_shuffling_rows(
    spark, tmp_path, configure, capsys
):
    configure({MAX_BROADCAST_ROWS.key: 2, "spark.sql.autoBroadcastJoinThreshold": -1})
    names = ["a.csv", "a b+%20[1]é*.csv", "x/y=1/a.csv", "#?;.csv", "😀.csv"]
    df = read(
        spark, tmp_path / "{my} drop%é", {name: f"State\n{name}" for name in names}
    )
    df.explain()
    assert not re.search("Arrow|Python|SortMergeJoin", capsys.readouterr().out)
    assert_same_rows(df, [(name, name, None) for name in names])


def test_large_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "LISTING_BATCH", 4)
    write_files(tmp_path, {f"{i}.csv": "" for i in range(10)})
    root = pa.record_batch({"file_path": [""], "is_folder": [True]})
    assert list(map(len, listing._expand_folders(tmp_path.as_uri(), True, [root]))) == [
        4,
        4,
        2,
    ]


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_raw_csv(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, str(tmp_path / "missing"))
