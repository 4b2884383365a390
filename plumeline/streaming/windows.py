"""Time-window aggregations backed by Spark's state store.

Rows are partially aggregated before the shuffle, and state per window has a fixed size regardless
of row count. Jobs that upsert into a table accept `lateness`, a watermark delay such as `7 days`.
When it is set, older windows are evicted and their late rows are dropped. Otherwise, no rows are
dropped as late and state is retained indefinitely.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import all_not_null, any_not_null
from plumeline.functions.sketches import distinct_sketch
from plumeline.functions.times import seconds_between, utc_date
from plumeline.schemas import (
    CITY_KEY,
    CITY_READING_KEY,
    OBSERVATION_SCHEMA,
    UNHEALTHY_AQI,
)
from plumeline.sources.stores import ROW_ID, Store
from plumeline.sources.tables import PartitionedTable
from plumeline.sources.topics import Topic, open_topic
from plumeline.streaming.codec import from_messages
from plumeline.streaming.running import (
    DailyTableSpec,
    for_each_batch,
    read_observation_stream,
)

WINDOW_SIZE = "10 minutes"
WATERMARK_DELAY = "10 minutes"

WINDOW_AVERAGES_SCHEMA = "window_start timestamp, window_end timestamp, state string, messages bigint, avg_aqi double"
SLIDING_AQI = DailyTableSpec(f"{WINDOW_AVERAGES_SCHEMA}, max_aqi int", "window_start")
ACTIVE_CITIES = DailyTableSpec(
    "hour_start timestamp, messages bigint, cities bigint, unhealthy_cities bigint",
    "hour_start",
)
FEED_HEALTH = DailyTableSpec(
    "hour_start timestamp, messages bigint, empty_messages bigint, no_timestamp bigint, "
    "older_than_10_min bigint, older_than_1_hour bigint, "
    "avg_age_seconds double, max_age_seconds bigint",
    "hour_start",
)


def compute_window_averages(
    messages: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute the message count and mean AQI per state and tumbling event-time window.

    When streaming, the watermark is global: a window closes once any state's event time is `delay`
    past its end. The window is then emitted and evicted, and late messages for it are dropped.
    """
    records = from_messages(messages, fields=["state", "timestamp", "aqi"])
    return _with_window_bounds(
        records.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", size), "state")
        .agg(F.count("*").alias("messages"), F.avg("aqi").alias("avg_aqi"))
    )


def start_window_averages(
    spark: SparkSession,
    source: str | Topic,
    sink: str | Store,
    checkpoint: str,
    size: str = WINDOW_SIZE,
    delay: str = WATERMARK_DELAY,
    run_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each state's mean AQI once per window, when the window closes.

    `emitted_on` is the `run_date` of a scheduled run, or the current UTC date if none is given.
    """
    emitted_on = F.lit(run_date) if run_date else utc_date(F.current_timestamp())
    averages = compute_window_averages(open_topic(source).stream(spark), size, delay)
    metadata_columns = {
        "emitted_on": emitted_on,
        ROW_ID: F.struct("window_start", "state"),
    }
    return Store.at(sink).append_stream(
        averages.withColumns(metadata_columns), checkpoint, every
    )


def sliding_aqi(
    observations: DataFrame, size: str = "60 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Compute the mean and maximum AQI per state over sliding event-time windows."""
    return _with_window_bounds(
        observations.filter(all_not_null("observed_at", "aqi"))
        .groupBy(F.window("observed_at", size, slide), "state")
        .agg(
            F.count("*").alias("messages"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def start_sliding_aqi(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of AQI per state over one-hour windows that slide every ten minutes."""
    windowed_df = sliding_aqi(
        _read_observations(spark, source, "observed_at", lateness)
    )
    target_table = SLIDING_AQI.at(spark, table)
    return _start_window_upserts(
        windowed_df, target_table, ["window_start", "state"], checkpoint, every
    )


def estimate_active_cities(observations: DataFrame) -> DataFrame:
    """Estimate distinct reporting cities, and those with unhealthy AQI, per event-time hour."""
    is_unhealthy = F.col("aqi") > UNHEALTHY_AQI
    return _aggregate_hourly(
        observations.filter(all_not_null(*CITY_READING_KEY)),
        "observed_at",
        F.hll_sketch_estimate(distinct_sketch(CITY_KEY)).alias("cities"),
        F.hll_sketch_estimate(distinct_sketch(CITY_KEY, only=is_unhealthy)).alias(
            "unhealthy_cities"
        ),
    )


def start_active_cities(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of hourly active city counts, using two HyperLogLog sketches per hour."""
    hourly_df = estimate_active_cities(
        _read_observations(spark, source, "observed_at", lateness)
    )
    return _start_window_upserts(
        hourly_df, ACTIVE_CITIES.at(spark, table), ["hour_start"], checkpoint, every
    )


def feed_health(observations: DataFrame) -> DataFrame:
    """Compute failed call counts and ingestion latency metrics per arrival hour."""
    payload_columns = [
        name
        for name in OBSERVATION_SCHEMA.names
        if name not in ("observation_id", "received_at")
    ]
    has_content = any_not_null(*payload_columns)
    age_seconds = seconds_between("observed_at", "received_at")
    return _aggregate_hourly(
        observations,
        "received_at",
        F.count_if(~has_content).alias("empty_messages"),
        F.count_if(has_content & F.isnull("observed_at")).alias("no_timestamp"),
        F.count_if(age_seconds > 600).alias("older_than_10_min"),
        F.count_if(age_seconds > 3600).alias("older_than_1_hour"),
        F.avg(age_seconds).alias("avg_age_seconds"),
        F.max(age_seconds).alias("max_age_seconds"),
    )


def start_feed_health(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of hourly feed health metrics."""
    hourly_df = feed_health(_read_observations(spark, source, "received_at", lateness))
    return _start_window_upserts(
        hourly_df, FEED_HEALTH.at(spark, table), ["hour_start"], checkpoint, every
    )


def _read_observations(
    spark: SparkSession, source: str, timestamp_col: str, lateness: str | None
) -> DataFrame:
    stream = read_observation_stream(spark, source)
    return stream.withWatermark(timestamp_col, lateness) if lateness else stream


def _with_window_bounds(windowed_df: DataFrame) -> DataFrame:
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windowed_df.select(*bounds, "*").drop("window")


def _aggregate_hourly(
    df: DataFrame, timestamp_col: str, *aggregates: Column
) -> DataFrame:
    hourly_df = df.groupBy(F.window(timestamp_col, "1 hour")).agg(
        F.count("*").alias("messages"), *aggregates
    )
    return hourly_df.select(F.col("window.start").alias("hour_start"), "*").drop(
        "window"
    )


def _start_window_upserts(
    windowed_df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert changed windows into `table`. Batches hold full totals, so replays are idempotent."""
    return for_each_batch(
        windowed_df, lambda batch_df, _: table.upsert(batch_df, keys), checkpoint, every
    )
