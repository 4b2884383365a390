"""Metrics from stored observations for tuning the poller and the windowed aggregation job."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.times import to_micros, micros_between, time_bucket
from plumeline.operators.relational import join_summary
from plumeline.schemas import CITY_KEY, CITY_READING_KEY

_MICROS_PER_MINUTE = to_micros(timedelta(minutes=1))


def polling_efficiency(observations: DataFrame) -> DataFrame:
    """Count each city's messages that were new readings, revisions or duplicates.

    The API quota is small, so cities whose stations rarely update can be polled less often.
    """
    versions = (
        observations.filter(all_not_null(*CITY_READING_KEY))
        .groupBy(*observations.drop("observation_id", "received_at").columns)
        .count()
    )
    message_count = F.sum("count")
    reading_count = F.count_distinct("observed_at")
    span_minutes = (
        micros_between(F.min("observed_at"), F.max("observed_at")) / _MICROS_PER_MINUTE
    )
    return versions.groupBy(*CITY_KEY).agg(
        message_count.alias("messages"),
        reading_count.alias("readings"),
        (F.count("*") - reading_count).alias("revisions"),
        (message_count - F.count("*")).alias("resends"),
        (F.count("*") / message_count).alias("useful_share"),
        F.try_divide(span_minutes, reading_count - 1).alias("minutes_per_reading"),
    )


def late_message_losses(
    observations: DataFrame,
    delay_minutes: Sequence[int] = (10, 30, 60, 180, 1440),
    window_minutes: int = 10,
    run_minutes: int = 5,
    keeps_running: bool = False,
) -> DataFrame:
    """Count the late messages the window job would drop, per state and candidate watermark delay.

    Assumes the job runs every `run_minutes`. A message is dropped if the maximum event time from
    earlier runs is at or after its window end plus the delay. That running maximum is computed over
    one row per run rather than over individual messages.

    A job that stops after each run advances its watermark before the next. With `keeps_running`,
    late data is filtered by the previous micro-batch's watermark, which lags by one run.
    """
    window = timedelta(minutes=window_minutes)
    run_interval = timedelta(minutes=run_minutes)
    arrivals = (
        observations.filter(all_not_null("observed_at"))
        .groupBy(
            "state",
            time_bucket("received_at", run_interval).alias("run"),
            ((time_bucket("observed_at", window) + 1) * to_micros(window)).alias(
                "window_end"
            ),
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(F.unix_micros("observed_at")).alias("newest"),
        )
    )
    watermark_lag = 2 if keeps_running else 1
    prior_runs_window = Window.orderBy("run").rangeBetween(
        Window.unboundedPreceding, -watermark_lag
    )
    max_event_times = arrivals.groupBy("run").agg(
        F.max(F.max("newest")).over(prior_runs_window).alias("seen")
    )

    is_late = (F.col("seen") - F.col("window_end")) / _MICROS_PER_MINUTE >= F.col(
        "delay_minutes"
    )
    dropped_count = F.sum(F.when(is_late, F.col("messages")).otherwise(0))
    return (
        join_summary(arrivals, max_event_times, ["run"])
        .withColumn("delay_minutes", F.explode(F.lit(sorted(set(delay_minutes)))))
        .groupBy("state", "delay_minutes")
        .agg(F.sum("messages").alias("messages"), dropped_count.alias("dropped"))
        .withColumn("dropped_share", F.col("dropped") / F.col("messages"))
    )
