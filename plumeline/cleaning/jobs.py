"""Jobs that clean and write daily deliveries, given input and output locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.cleaning.daily import OK, clean_daily, cast_daily_columns, with_verdicts
from plumeline.cleaning.deliveries import HistoryTable, yearly_table
from plumeline.cleaning.long_table import pollutant_long_table
from plumeline.errors import RowsLostError
from plumeline.functions.numbers import finite
from plumeline.schemas import SITE_KEY, TABLE_SCHEMAS
from plumeline.sources.datasets import read_clean
from plumeline.sources.raw_csv import read_raw_csv
from plumeline.sources.stores import Store


def read_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Read a raw delivery from `csv:<folder>` or a string-typed table at `parquet:<path>`.

    An unprefixed path is read as Parquet if it ends in `.parquet`, otherwise as CSV. A source with
    only files of other formats is rejected, as an empty delivery would truncate downstream tables.
    """
    file_format, _, path = source.partition(":")
    if file_format not in ("csv", "parquet"):
        file_format = "parquet" if source.rstrip("/").endswith(".parquet") else "csv"
        path = source
    if file_format == "parquet":
        return Store.at(path).read_input(spark, TABLE_SCHEMAS["daily_raw"])
    return read_raw_csv(spark, path, expect_csv=True)


def clean_delivery(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the clean table with the complete rows of a raw delivery."""
    return Store.at(output).replace(clean_daily(read_delivery(spark, source)))


def clean_delivery_strictly(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Overwrite the clean table with valid rows and the quarantine table with invalid rows.

    Quarantined rows keep their raw strings so they can be fixed and reprocessed. Returns the union
    of both tables, cast to the clean schema, with a `verdict` column.
    """
    raw = read_delivery(spark, source)
    validated = with_verdicts(raw)
    is_valid = F.col("verdict") == OK
    clean = Store.at(output).replace(cast_daily_columns(validated.filter(is_valid)))
    rejected = Store.at(quarantine).replace(validated.filter(~is_valid))

    written = clean.withColumn("verdict", F.lit(OK)).unionByName(
        cast_daily_columns(rejected, ["verdict"])
    )
    input_count = raw.count()
    output_count = written.count()
    if output_count != input_count:
        raise RowsLostError(
            f"{source} has {input_count} lines, but {output_count} were stored"
        )
    return written


def store_long_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the long table with the most complete reading per site, day and pollutant."""
    return Store.at(output).replace(pollutant_long_table(read_delivery(spark, source)))


def store_by_year(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a clean table partitioned by year and return control totals for the written data."""
    table = yearly_table(spark, output)
    table.replace(read_clean(spark, source))
    return yearly_control_totals(table.read())


def yearly_control_totals(daily: DataFrame) -> DataFrame:
    """Compute yearly control totals for reconciling copies of a clean table."""
    site_totals = daily.groupBy(F.year("date_local").alias("year"), *SITE_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("date_local").alias("first_date"),
        F.max("date_local").alias("last_date"),
        F.sum(finite("no2_aqi")).alias("no2_aqi_sum"),
    )
    return site_totals.groupBy("year").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("sites"),
        F.sum("no2_aqi_sum").alias("no2_aqi_sum"),
    )


def load_history(spark: SparkSession, source: str, history: str) -> None:
    """Initialize the history table with a full load from a clean table."""
    HistoryTable(spark, history).load(read_clean(spark, source))


def merge_delivery(
    spark: SparkSession,
    source: str,
    history: str,
    quarantine: str,
    delivery_id: str | None = None,
) -> DataFrame:
    """Clean a raw delivery and upsert it into the history table by site-day.

    Returns the full history with each row's change type for this delivery. `delivery_id` defaults
    to a fingerprint of the rows, so successive deliveries can reuse the same source path.
    """
    table = HistoryTable(spark, history)
    updates = clean_daily(read_delivery(spark, source))
    return table.read_changes(
        table.merge(updates, Store.at(quarantine), delivery_id).delivery
    )
