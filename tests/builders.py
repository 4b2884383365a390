"""Builders for small test tables, from rows that specify only the relevant columns."""

import csv
import io
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.schemas import DAILY_SCHEMA, MEASURE_COLUMNS, RAW_COLUMNS, TABLE_SCHEMAS

DEFAULT_SITE = {
    "state": "S",
    "county": "C",
    "site_num": "1",
    "city": "Town",
    "address": "1 Main St",
}


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def at(hours: float = 0, minutes: float = 0, micros: int = 0) -> datetime:
    start = datetime(2025, 7, 1, tzinfo=UTC)
    return start + timedelta(hours=hours, minutes=minutes, microseconds=micros)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_daily_rows(rows: Iterable[dict]) -> list[dict]:
    """Build clean daily rows, defaulting to a single site and consecutive dates."""
    return [
        {**DEFAULT_SITE, "date_local": day(index), **row}
        for index, row in enumerate(rows)
    ]


def make_daily_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, make_daily_rows(rows), DAILY_SCHEMA)


def make_raw_rows(rows: Iterable[dict]) -> list[dict]:
    """Build raw rows, filling unspecified columns with valid defaults."""
    defaults = {
        **DEFAULT_SITE,
        "date_local": "2020-01-01",
        **dict.fromkeys(MEASURE_COLUMNS.values(), "1"),
    }
    return [{**defaults, **row} for row in rows]


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, make_raw_rows(rows), TABLE_SCHEMAS["daily_raw"])


def make_message_rows(
    payloads: Iterable[str | bytes | None], first_id: int = 0
) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "received_at": at(minutes=message_id),
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def add_parquet_file(folder: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Atomically add a Parquet file, as streaming sources require, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)
    return str(folder)


def write_files(
    folder: Path, files: Mapping[str, str], mtime: int | None = None
) -> str:
    """Write text files at paths relative to `folder` and return the folder path.

    If given, `mtime` sets each file's modification time, in epoch seconds.
    """
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
        if mtime is not None:
            os.utime(folder / name, (mtime, mtime))
    return str(folder)


def make_csv_text(rows: Iterable[dict], columns: Sequence[str] = RAW_COLUMNS) -> str:
    """Serialize raw rows in the source CSV format, with headers such as `NO2 1ST MAX VALUE`."""
    buffer = io.StringIO()
    header = [name.replace("_", " ").upper() for name in columns]
    csv.writer(buffer).writerows(
        [header, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue()
