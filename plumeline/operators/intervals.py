"""Time-based lags, range joins and sessions, shuffled by key and time bucket to reduce key skew."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.times import to_micros, micros_between, time_bucket


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from each key's previous row, or nulls if there is none within `lookback`.

    `columns` maps output names to source columns. Timestamps must be unique within a key. Rows in
    the last `lookback` of a bucket are replicated to the next one, so the lag works across buckets.
    """
    bucket_size = 4 * lookback
    bucket = time_bucket(time_col, bucket_size)
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    is_recent = micros_between(F.lag(time_col).over(window), time_col) <= to_micros(
        lookback
    )
    return (
        df.withColumn(
            "_block",
            F.explode(F.sequence(bucket, time_bucket(time_col, bucket_size, lookback))),
        )
        .withColumns(
            {
                name: F.when(is_recent, F.lag(source).over(window))
                for name, source in columns.items()
            }
        )
        .filter(F.col("_block") == bucket)
        .drop("_block")
    )


def left_range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join on `keys`, matching all right rows at most `tolerance` earlier or later.

    Each right row is replicated to the two buckets where it could match, so about half of the
    candidate pairs are matches, regardless of the length of a key's time series.
    """
    bucket_size = 2 * tolerance
    buckets = F.array(
        *(
            time_bucket(right_time_col, bucket_size, shift)
            for shift in (-tolerance, tolerance)
        )
    )
    right_aliases = {name: f"_right_{name}" for name in (*keys, "_block")}
    replicated_right = right.withColumn(
        "_block", F.explode(buckets)
    ).withColumnsRenamed(right_aliases)
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    within_tolerance = F.abs(
        micros_between(left_time_col, right_time_col)
    ) <= to_micros(tolerance)
    return (
        left.withColumn("_block", time_bucket(left_time_col, bucket_size))
        .join(replicated_right, [*key_conditions, within_tolerance], "left")
        .drop("_block", *right_aliases.values())
    )


def aggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows into one span from `first_at` to `last_at` per key and bucket of size `gap`.

    An idle period longer than `gap` cannot fit inside a bucket, so the spans preserve every session
    boundary, while even a hot key has at most one span per bucket.
    """
    return (
        df.groupBy(*keys, time_bucket(time_col, gap).alias("_block"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *aggregates,
        )
        .drop("_block")
    )


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign the same `session` number to a key's spans that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        micros_between(max_previous_end, "first_at") <= to_micros(gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("_starts", new_session_flag)
        .withColumn("session", F.sum("_starts").over(window))
        .drop("_starts")
    )
