"""Read daily CSV files into one all-string DataFrame, resolving columns by each file's header.

Spark's CSV source applies one file's header to all files by position, which silently swaps columns
in files with a different column order. It also drops lines containing only spaces. Instead, this
module reads just the first line of each file up front, scans the files with Spark's text source,
and broadcast-joins each line to its file's header to select fields by name.
"""

import csv
import io
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.columns import empty_to_null
from plumeline.operators.relational import create_local_df, union_all
from plumeline.schemas import RAW_COLUMNS
from plumeline.scratch import materialize
from plumeline.settings import MAX_BROADCAST_ROWS
from plumeline.sources.listing import (
    file_name,
    open_subtree_filesystem,
    is_visible_csv,
    list_files,
)
from plumeline.sources.paths import StoragePath

# Matches paths that Spark's file sources skip or can't open.
_SPARK_HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]|:|\._COPYING_/"

# A line is valid if every quoted field has a closing quote.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_VALID_CSV_LINE_PATTERN = rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

_HEADERS_SCHEMA = "file_path string, header string, width int, positions array<int>"
_LINES_PER_BATCH = 10_000


def read_raw_csv(
    spark: SparkSession, folder: str, expect_csv: bool = False
) -> DataFrame:
    """Return `file_path` and the raw columns for every non-empty data line under `folder`.

    Header names are lowercased and spaces are replaced with underscores. Missing columns, missing
    fields and empty fields become null; unknown columns and extra fields are ignored. Multiline
    fields aren't supported, which keeps large files splittable. If a line has an unclosed quote,
    all of its quotes are treated as literal text. Files that arrive after this call aren't read.

    With `expect_csv`, raise `ValueError` if the folder contains only non-CSV files.
    """
    root = StoragePath(spark, folder)
    listing = list_files(spark, folder).filter(
        (F.col("size_bytes") > 0) & ~file_name().like(".%")
    )
    listing = listing.select("file_path", is_visible_csv().alias("is_csv"))
    files = materialize(
        listing.mapInArrow(partial(_read_headers, root.uri()), _HEADERS_SCHEMA)
    )
    is_csv = F.isnotnull("header")
    is_hidden = F.col("file_path").rlike(_SPARK_HIDDEN_PATH_PATTERN)
    counts = (
        F.count("*"),
        F.count_if(is_csv & ~is_hidden),
        F.count_if(is_csv & is_hidden),
    )
    file_count, visible_count, hidden_count, max_width = files.agg(
        *counts, F.max("width")
    ).first()
    if not visible_count and not hidden_count:
        if file_count and expect_csv:
            raise ValueError(f"{folder} has {file_count} files but no CSV file")
        return create_local_df(
            spark, [], ", ".join(f"{n} string" for n in ("file_path", *RAW_COLUMNS))
        )

    dfs = _scan_data_lines(root, files.filter(is_csv & ~is_hidden), visible_count)
    if hidden_count:
        read_lines = partial(_read_unscannable_lines, root.uri())
        dfs.append(
            files.filter(is_csv & is_hidden).mapInArrow(
                read_lines, f"{_HEADERS_SCHEMA}, line string"
            )
        )

    lines = _with_fields(union_all(dfs).filter(F.col("line") != ""), max(max_width, 1))
    # Use separate generators for field selection and empty-to-null conversion. Combined, they would
    # generate a method too large for the JVM to JIT-compile, doubling the runtime.
    selected = (
        F.get("fields", F.get("positions", i)).alias(n)
        for i, n in enumerate(RAW_COLUMNS)
    )
    normalized = (empty_to_null(name).alias(name) for name in RAW_COLUMNS)
    for columns in (selected, normalized):
        lines = lines.select("file_path", F.inline(F.array(F.struct(*columns))))
    return lines


def _with_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add a `fields` array with each line's first `width` fields, and possibly more.

    Only lines containing quotes need the CSV parser.
    """
    line = F.col("line")
    names = [f"field{index}" for index in range(width)]
    padded = F.concat(line, F.repeat(F.lit(","), width - F.col("width")))
    parsed = F.from_csv(
        padded, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    quoted = F.col("quoted")
    fields = F.when(quoted.isNull(), F.split(line, ",")).otherwise(
        F.array(*(quoted[name] for name in names))
    )
    is_quoted = line.contains('"') & line.rlike(_VALID_CSV_LINE_PATTERN)
    lines = lines.withColumn("quoted", F.when(is_quoted, parsed))
    # Wrap the split in a generator so that pushed-down filters don't evaluate it again.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def _scan_data_lines(
    root: StoragePath, headers: DataFrame, file_count: int
) -> list[DataFrame]:
    """Read data lines from the files Spark can scan, joined to `headers` on `file_path`.

    Files are hashed into buckets whose headers are small enough to broadcast. A scan doesn't expose
    line numbers, so lines equal to the header are counted and one occurrence per file is dropped.
    """
    spark = headers.sparkSession
    num_buckets = math.ceil(file_count / MAX_BROADCAST_ROWS.get(spark))
    if not num_buckets:
        return []
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(root))
    text_df = spark.read.text(
        escaped_path, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    encoded_path = F.substr(
        "_metadata.file_path", F.lit(len(root.scanned_uri().rstrip("/")) + 2)
    )
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    path = F.when(encoded_path.contains("%"), decoded_path).otherwise(encoded_path)

    def is_in_bucket(bucket: int, file_path: Column) -> Column:
        return (
            F.pmod(F.hash(file_path), num_buckets) == bucket
            if num_buckets > 1
            else F.lit(True)
        )

    dfs = []
    for bucket in range(num_buckets):
        bucket_headers = F.broadcast(
            headers.filter(is_in_bucket(bucket, F.col("file_path")))
        )
        lines = (
            text_df.filter(~encoded_path.contains(":") & is_in_bucket(bucket, path))
            .select(path.alias("file_path"), F.make_valid_utf8("value").alias("line"))
            .join(bucket_headers, "file_path")
        )
        is_header = F.col("line") == F.col("header")
        header_counts = lines.filter(is_header).groupBy(*lines.columns).count()
        duplicates = F.explode(F.array_repeat("line", F.col("count").cast("int") - 1))
        dfs += [
            lines.filter(~is_header),
            header_counts.withColumn("line", duplicates).drop("count"),
        ]
    return dfs


def _read_headers(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each CSV file's header line, field count and raw column positions."""
    fs = open_subtree_filesystem(uri)
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "header": pa.string(),
            "width": pa.int32(),
            "positions": pa.list_(pa.int32()),
        }
    )

    def parse_header(file_path: str, is_csv: bool) -> dict:
        if not is_csv:
            return {"file_path": file_path}
        with _open_text(fs, file_path) as file:
            header = file.readline().removesuffix("\n")
        names = next(csv.reader([header.lower().replace(" ", "_")]))
        positions = [
            names.index(name) if name in names else None for name in RAW_COLUMNS
        ]
        return dict(zip(schema.names, (file_path, header, len(names), positions)))

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [parse_header(**row) for row in batch.to_pylist()], schema
        )


def _read_unscannable_lines(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield data lines from the files Spark can't scan, each with its file's header metadata."""
    fs = open_subtree_filesystem(uri)
    for batch in batches:
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            with _open_text(fs, path) as file:
                file.readline()
                while lines := [
                    line.removesuffix("\n") for line in islice(file, _LINES_PER_BATCH)
                ]:
                    yield batch.take([row_index] * len(lines)).append_column(
                        "line", lines
                    )


def _open_text(fs: FileSystem, path: str) -> io.TextIOWrapper:
    stream = io.BufferedReader(fs.open_input_stream(path, compression=None))
    return io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace")
