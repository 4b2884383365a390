"""Land new CSV files from a drop folder in a flat raw folder, deduplicated by file name.

The landing log consists of two append-only tables. `claims` records the planned outcome of every
discovered file before anything is copied, and `receipts` records completed copies. An interrupted
run resumes from the claims that have no receipt.
"""

import hashlib
import logging
import math
import uuid
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.ordered import with_running_total
from plumeline.operators.relational import create_local_df
from plumeline.scratch import materialize_and_count, new_scratch_path
from plumeline.sources.listing import (
    file_name,
    open_subtree_filesystem,
    is_visible_csv,
    list_files,
)
from plumeline.sources.paths import StoragePath
from plumeline.sources.stores import Store

FILES_PER_BATCH = 10_000

_LOG_SCHEMAS = {
    "claims": "file_path string, file_name string, outcome string",
    "receipts": "file_path string, is_own_copy boolean, size_bytes bigint, sha256 string",
}
_CHUNK_BYTES = 8 << 20

logger = logging.getLogger(__name__)


def land_files(
    spark: SparkSession,
    drop: str,
    raw: str,
    log: str,
    files_per_batch: int = FILES_PER_BATCH,
    min_age_seconds: int = 0,
) -> DataFrame:
    """Copy new CSV files under the drop folder to the raw folder and return the full landing log.

    When files share a name, the earliest modified is marked `landed` and the rest `conflict`.
    Hidden and non-CSV files are `skipped`. Source files are never modified. If producers write in
    place, use `min_age_seconds` to defer possibly incomplete files to a later run.
    """
    if files_per_batch < 1:
        raise ValueError(f"files_per_batch must be at least 1, got {files_per_batch}")
    files = list_files(spark, drop)
    claims = _read_log(spark, log, "claims")
    if min_age_seconds:
        eligible_at = F.col("modified_at") + timedelta(seconds=min_age_seconds)
        files = files.filter(eligible_at <= F.current_timestamp())
    new_files, new_file_count = materialize_and_count(
        files.join(claims, "file_path", "left_anti")
    )
    if new_file_count:
        Store.at(log).child("claims").append(claim_file_names(new_files, claims))

    raw_folder = StoragePath(spark, raw)
    raw_folder.make_folder()
    copy = partial(_copy_files, StoragePath(spark, drop).uri(), raw_folder.uri())
    pending = read_landing_log(spark, log).filter(F.col("outcome") == "pending")
    tasks = min(files_per_batch, spark.sparkContext.defaultParallelism)
    for batch in _batches(pending.select("file_path", "file_name"), files_per_batch):
        receipts = batch.repartition(tasks, "file_path").mapInArrow(
            copy, _LOG_SCHEMAS["receipts"]
        )
        Store.at(log).child("receipts").append(receipts)
    return read_landing_log(spark, log)


def claim_file_names(new_files: DataFrame, claims: DataFrame) -> DataFrame:
    """Assign each new file an outcome: `pending` (to be copied), `conflict` or `skipped`."""
    candidates = new_files.withColumn("file_name", file_name())
    winners = (
        candidates.groupBy("file_name")
        .agg(F.min(F.struct("modified_at", "file_path"))["file_path"].alias("winner"))
        .join(claims.filter(F.col("outcome") == "pending"), "file_name", "left_anti")
    )
    outcome = (
        F.when(~is_visible_csv(), "skipped")
        .when(F.isnotnull("winner"), "pending")
        .otherwise("conflict")
    )
    # Force a sort-merge join: Spark can't estimate a listing's size and would always broadcast it.
    winner_paths = winners.select("winner").hint("merge")
    return candidates.join(
        winner_paths, F.col("file_path") == F.col("winner"), "left"
    ).select("file_path", "file_name", outcome.alias("outcome"))


def read_landing_log(spark: SparkSession, log: str) -> DataFrame:
    """Return one row per discovered file, with the size and SHA-256 of each landed copy.

    A file is also marked `conflict` if the raw folder already had a file with the same name but
    different content. A `pending` file stays pending while it is missing from the drop folder.
    """
    is_landed = F.col("is_own_copy")
    outcome = (
        F.when(is_landed, "landed")
        .when(~is_landed, "conflict")
        .otherwise(F.col("outcome"))
    )
    return (
        _read_log(spark, log, "claims")
        .join(_read_log(spark, log, "receipts"), "file_path", "left")
        .select(
            "file_path",
            "file_name",
            outcome.alias("outcome"),
            *(
                F.when(is_landed, F.col(name)).alias(name)
                for name in ("size_bytes", "sha256")
            ),
        )
    )


def _read_log(spark: SparkSession, log: str, part: str) -> DataFrame:
    if not (StoragePath(spark, log) / part).exists():
        return create_local_df(spark, [], _LOG_SCHEMAS[part])
    return Store.at(log).child(part).read(spark, _LOG_SCHEMAS[part])


def _batches(files: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield batches of up to `size` files in path order, each stored and read separately."""
    spark = files.sparkSession
    files, count = materialize_and_count(files)
    logger.info("%d files to land", count)
    if count > size:
        numbered = with_running_total(
            files, [], ["file_path"], F.lit(1), "batch", row_count=count
        )
        manifest_path = new_scratch_path(spark, "landing")
        batched = numbered.withColumn("batch", F.floor((F.col("batch") - 1) / size))
        batched.write.parquet(manifest_path, partitionBy="batch")
        for batch_index in range(math.ceil(count / size)):
            yield spark.read.schema(files.schema).parquet(
                f"{manifest_path}/batch={batch_index}"
            )
    elif count:
        yield files


def _copy_files(
    drop_uri: str, raw_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    drop = open_subtree_filesystem(drop_uri)
    raw = open_subtree_filesystem(raw_uri)
    for batch in batches:
        receipts = [
            _copy_file(drop, file["file_path"], raw, file["file_name"])
            for file in batch.to_pylist()
            if drop.get_file_info(file["file_path"]).is_file
        ]
        if receipts:
            yield pa.RecordBatch.from_pylist(receipts)


def _copy_file(drop: FileSystem, path: str, raw: FileSystem, name: str) -> dict:
    """Copy to a hidden temporary file, then rename it. Retries keep the existing copy."""
    if raw.get_file_info(name).type == FileType.NotFound:
        temp_name = f".landing-{uuid.uuid4().hex}"
        try:
            with raw.open_output_stream(temp_name, compression=None) as target:
                digest = _digest(drop, path, target)
            raw.move(temp_name, name)
        finally:
            if raw.get_file_info(temp_name).is_file:
                raw.delete_file(temp_name)
        return {"file_path": path, "is_own_copy": True, **digest}
    digest = _digest(raw, name)
    return {"file_path": path, "is_own_copy": digest == _digest(drop, path), **digest}


def _digest(files: FileSystem, path: str, copy_to: pa.NativeFile | None = None) -> dict:
    size, checksum = 0, hashlib.sha256()
    with files.open_input_stream(path, compression=None) as source:
        while chunk := source.read(_CHUNK_BYTES):
            size += len(chunk)
            checksum.update(chunk)
            if copy_to is not None:
                copy_to.write(chunk)
    return {"size_bytes": size, "sha256": checksum.hexdigest()}
