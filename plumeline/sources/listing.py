"""Recursive file listing that runs on the executors and returns a DataFrame.

Spark's file sources skip empty files and names that start with `_` or `.`. Every file in a drop
folder must be accounted for, so tasks list and open files with `pyarrow.fs` instead.
"""

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.sources.paths import StoragePath

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)

# Maximum number of listing entries that a task buffers at a time.
LISTING_BATCH = 8192


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `file_path`, `size_bytes` and `modified_at` of every file under `folder`.

    Subfolders in the first two levels are distributed across tasks.
    """
    root = StoragePath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(folder)
    expand_one_level = partial(_expand_folders, root.uri(), False)
    expand_recursively = partial(_expand_folders, root.uri(), True)
    num_partitions = spark.sparkContext.defaultParallelism
    root_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"), F.lit(True).alias("is_folder")
    )
    return (
        root_df.mapInArrow(expand_one_level, _ENTRY_SCHEMA)
        .repartition(num_partitions, "file_path")
        .mapInArrow(expand_one_level, _ENTRY_SCHEMA)
        .repartition(num_partitions, "file_path")
        .mapInArrow(expand_recursively, _ENTRY_SCHEMA)
        .filter(~F.col("is_folder"))
        .select(
            "file_path",
            "size_bytes",
            F.timestamp_micros("modified_micros").alias("modified_at"),
        )
    )


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def is_visible_csv() -> Column:
    """Check that the file name in `file_path` ends with `.csv` and doesn't start with a dot."""
    return file_name().endswith(".csv") & ~file_name().startswith(".")


def open_subtree_filesystem(uri: str) -> SubTreeFileSystem:
    """Open a file system rooted at `uri` for use in executor tasks."""
    fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(path, fs)


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents and pass file entries through unchanged."""
    fs = open_subtree_filesystem(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        if not is_folder.all():
            yield batch.filter(~is_folder)
        folders = batch["file_path"].filter(is_folder).to_pylist()
        entries = (
            {
                "file_path": info.path,
                "is_folder": info.type == FileType.Directory,
                "size_bytes": info.size or 0,
                "modified_micros": (info.mtime_ns or 0) // 1000,
            }
            for info in chain.from_iterable(
                _walk(fs, folder, recursive) for folder in folders
            )
        )
        while chunk := list(islice(entries, LISTING_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)


def _walk(fs: SubTreeFileSystem, folder: str, recursive: bool) -> Iterator[FileInfo]:
    for info in _iter_entries(fs, folder):
        if recursive and info.type == FileType.Directory:
            yield from _walk(fs, info.path, recursive)
        elif info.type in (FileType.File, FileType.Directory):
            yield info


def _iter_entries(fs: SubTreeFileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield folder entries, lazily for local paths. PyArrow can only list remote ones eagerly."""
    if fs.base_fs.type_name != "local":
        yield from fs.get_file_info(FileSelector(folder, allow_not_found=True))
        return
    with suppress(FileNotFoundError), os.scandir(fs.base_path + folder) as entries:
        yield from (
            fs.get_file_info(posixpath.join(folder, entry.name)) for entry in entries
        )
