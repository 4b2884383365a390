"""Readers for the tables in a data directory and for the clean daily table in any store."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.schemas import DAILY_SCHEMA, TABLE_SCHEMAS
from plumeline.sources.stores import Store


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using its declared schema to skip inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read the 22 columns of a clean daily table, partitioned or not."""
    return Store.at(path).read_input(spark, DAILY_SCHEMA)


def preview(df: DataFrame, count: int = 20, show: bool = False) -> DataFrame:
    """Return up to `count` arbitrary rows without a full scan. `show` prints them untruncated."""
    preview_df = df.limit(count)
    if show:
        preview_df.show(count, truncate=False)
    return preview_df


def preview_table(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Return up to `count` arbitrary rows from a Parquet table of any size."""
    return preview(spark.read.parquet(source), count)
