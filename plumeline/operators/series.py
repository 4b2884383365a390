"""Daily time series (one row per key and day) and run detection (gaps and islands).

Data is aggregated by day first. This allows partial aggregation before the shuffle and reduces even
the largest site or city to one row per calendar day, which keeps window partitions small.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import finite
from plumeline.schemas import POLLUTANTS


def daily_maximum(
    daily: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the maximum `value` per key and day, ignoring rows with a null key, date or value."""
    return (
        daily.filter(all_not_null(*keys, "date_local", value))
        .groupBy(*keys, "date_local")
        .agg(F.max(value).alias(output_col))
    )


def daily_max_aqis(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum finite AQI per key and day, in a column named after each pollutant."""
    return (
        daily.filter(all_not_null(*keys, "date_local"))
        .groupBy(*keys, "date_local")
        .agg(*(F.max(finite(f"{p}_aqi")).alias(p) for p in POLLUTANTS))
    )


def assign_run_ids(
    series: DataFrame,
    keys: Sequence[str],
    continues_run: Callable[[Callable[[str], Column]], Column],
    run_col: str = "run",
) -> DataFrame:
    """Number the runs of each daily series from 1, in date order.

    `continues_run(previous)` returns whether a row belongs to the same run as the previous
    reported day; `previous(column)` returns that day's value.
    """
    date_window = Window.partitionBy(*keys).orderBy("date_local")
    start_flag = F.when(
        continues_run(lambda column: F.lag(column).over(date_window)), 0
    ).otherwise(1)
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        series.withColumn("_starts", start_flag)
        .withColumn(run_col, F.sum("_starts").over(cumulative_window).cast("int"))
        .drop("_starts")
    )
