"""Stateless alerts on individual readings. Duplicate and late messages also trigger alerts."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.air import overall_aqi
from plumeline.functions.arrays import nearest_rank_quantile
from plumeline.functions.times import utc_date
from plumeline.operators.relational import broadcast_if_small
from plumeline.operators.series import daily_maximum
from plumeline.schemas import CITY_KEY, CITY_READING_KEY
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import ROW_ID, Store
from plumeline.sources.topics import Topic, open_topic
from plumeline.streaming.codec import from_messages
from plumeline.streaming.running import read_observation_stream

BASELINES_SCHEMA = (
    "state string, city string, month int, baseline_aqi double, history_days int"
)
ABOVE_BASELINE_SCHEMA = (
    "observation_id bigint, state string, city string, observed_at timestamp, aqi int, "
    "baseline_aqi double, history_days int"
)


@dataclass(frozen=True)
class AlertRule:
    """A strict comparison of one measure with a threshold. Null values never trigger an alert."""

    name: str
    measure: str
    compare: Callable[[Column, float], Column]
    threshold: float

    def fires(self, threshold: float | None = None) -> Column:
        return self.compare(
            F.col(self.measure), self.threshold if threshold is None else threshold
        )

    def start(
        self,
        spark: SparkSession,
        source: str | Topic,
        sink: str | Store,
        checkpoint: str,
        threshold: float | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Stream records that breach the threshold from the clean topic to the sink."""
        records = from_messages(open_topic(source).stream(spark), keep=["message_id"])
        alerts = records.filter(self.fires(threshold)).withColumnRenamed(
            "message_id", ROW_ID
        )
        return Store.at(sink).append_stream(alerts, checkpoint, every)


# The thresholds are in AQI points, degrees Celsius, percent and metres per second, respectively.
HIGH_AQI = AlertRule("aqi", "aqi", operator.gt, 10)
HEAT = AlertRule("heat", "temperature", operator.gt, 30)
LOW_HUMIDITY = AlertRule("low_humidity", "humidity", operator.lt, 30)
STRONG_WIND = AlertRule("strong_wind", "wind_speed", operator.gt, 15.0)

WEATHER_ALERTS = (HEAT, LOW_HUMIDITY, STRONG_WIND)
ALERTS = (HIGH_AQI, *WEATHER_ALERTS)


def city_baselines(
    daily: DataFrame, percentile: int = 95, min_days: int = 20
) -> DataFrame:
    """Compute the given percentile of historical daily AQI per city and calendar month.

    Each group has at most 31 rows per year of history, so it is safe to sort as a single array.
    """
    baseline = nearest_rank_quantile(
        F.sort_array(F.collect_list("aqi")), percentile, 100
    )
    return (
        daily_maximum(daily, CITY_KEY, overall_aqi(), "aqi")
        .groupBy(*CITY_KEY, F.month("date_local").alias("month"))
        .agg(
            baseline.alias("baseline_aqi"),
            F.count("*").cast("int").alias("history_days"),
        )
        .filter(F.col("history_days") >= min_days)
    )


def store_baselines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute baselines from a clean daily table and overwrite `output` with them."""
    return Store.at(output).replace(city_baselines(read_clean(spark, source)))


def filter_above_baseline(observations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return observations whose AQI exceeds their city's baseline for that calendar month."""
    return (
        observations.withColumn("month", F.month(utc_date("observed_at")))
        .join(baselines, [*CITY_KEY, "month"])
        .filter(F.col("aqi") > F.col("baseline_aqi"))
        .select(
            "observation_id", *CITY_READING_KEY, "aqi", "baseline_aqi", "history_days"
        )
    )


def start_above_history(
    spark: SparkSession,
    source: str,
    baselines: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream live readings that exceed their city's historical AQI baseline to the sink.

    The baseline table grows with the number of cities, so it is only broadcast if its row count is
    small enough. Otherwise a shuffle join is used, and adaptive query execution handles city skew.
    """
    lookup = Store.at(baselines).read(spark, BASELINES_SCHEMA)
    alerts = filter_above_baseline(
        read_observation_stream(spark, source),
        broadcast_if_small(lookup, lookup.count()),
    ).withColumn(ROW_ID, F.col("observation_id"))
    return Store.at(sink).append_stream(alerts, checkpoint, every)
