"""Alerts derived from pairs of readings for the same city: AQI spikes and fire weather."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import is_finite
from plumeline.operators.intervals import left_range_join, with_previous_values
from plumeline.schemas import CITY_KEY, CITY_READING_KEY
from plumeline.streaming.alerts import LOW_HUMIDITY, STRONG_WIND
from plumeline.streaming.derived import DerivedTable
from plumeline.streaming.running import (
    DailyTableSpec,
    UpsertTableSpec,
    read_observation_stream,
)

JUMP_LOOKBACK = timedelta(minutes=60)
ALERT_JOIN_TOLERANCE = timedelta(hours=3)

AQI_JUMPS = UpsertTableSpec(
    "state string, city string, observed_at timestamp, aqi int, "
    "previous_at timestamp, previous_aqi int, rise int",
    "observed_at",
    keys=CITY_READING_KEY,
)
FIRE_WEATHER = UpsertTableSpec(
    "state string, city string, wind_at timestamp, wind_speed double, "
    "dry_at timestamp, humidity int",
    "wind_at",
    keys=(*CITY_KEY, "wind_at", "dry_at"),
)

_READING_KEY_SCHEMA = "state string, city string, observed_at timestamp"
_AQI_READINGS = DailyTableSpec(f"{_READING_KEY_SCHEMA}, aqi int", "observed_at")
_WIND_AND_DRY_ALERTS = DailyTableSpec(
    f"{_READING_KEY_SCHEMA}, wind_speed double, humidity int", "observed_at"
)


def aqi_readings(observations: DataFrame) -> DataFrame:
    """Deduplicate readings by city and event time, keeping the maximum AQI."""
    valid_df = observations.filter(all_not_null(*CITY_READING_KEY, "aqi"))
    return valid_df.groupBy(*CITY_READING_KEY).agg(F.max("aqi").alias("aqi"))


def aqi_jumps(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Return readings whose AQI exceeds the city's previous reading by more than `threshold`.

    The previous reading must be at most one hour older.
    """
    lag_columns = {"previous_at": "observed_at", "previous_aqi": "aqi"}
    aqi_increase = F.col("aqi").cast("long") - F.col("previous_aqi")
    return (
        with_previous_values(
            readings, CITY_KEY, "observed_at", JUMP_LOOKBACK, lag_columns
        )
        .filter(aqi_increase > threshold)
        .withColumn("rise", aqi_increase.try_cast("int"))
    )


def start_aqi_jumps(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    threshold: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of AQI spikes. Readings may arrive out of order."""
    detect_jumps = partial(aqi_jumps, threshold=threshold)
    derived_table = DerivedTable(
        _AQI_READINGS, aqi_readings, AQI_JUMPS, detect_jumps, JUMP_LOOKBACK
    )
    return derived_table.start(
        read_observation_stream(spark, source), table, checkpoint, every
    )


def union_wind_and_dry_alerts(
    wind_source: DataFrame, dry_source: DataFrame
) -> DataFrame:
    """Union strong-wind alerts from `wind_source` with low-humidity alerts from `dry_source`."""
    wind_alerts = wind_source.filter(STRONG_WIND.fires() & is_finite("wind_speed"))
    dry_alerts = dry_source.filter(LOW_HUMIDITY.fires())
    return (
        wind_alerts.select(*CITY_READING_KEY, "wind_speed")
        .unionByName(
            dry_alerts.select(*CITY_READING_KEY, "humidity"), allowMissingColumns=True
        )
        .filter(all_not_null(*CITY_READING_KEY))
    )


def worst_alerts(alerts: DataFrame) -> DataFrame:
    """Return the maximum wind speed and minimum humidity per city and event time."""
    return alerts.groupBy(*CITY_READING_KEY).agg(
        F.max("wind_speed").alias("wind_speed"), F.min("humidity").alias("humidity")
    )


def fire_weather(alerts: DataFrame) -> DataFrame:
    """Left join wind alerts to low-humidity alerts for the same city within three hours.

    Expects the output of `worst_alerts`.
    """

    def select_alerts(measure_col: str, timestamp_alias: str) -> DataFrame:
        non_null_df = alerts.filter(F.isnotnull(measure_col))
        return non_null_df.select(
            *CITY_KEY, F.col("observed_at").alias(timestamp_alias), measure_col
        )

    wind_alerts = select_alerts("wind_speed", "wind_at")
    dry_alerts = select_alerts("humidity", "dry_at")
    return left_range_join(
        wind_alerts, dry_alerts, CITY_KEY, "wind_at", "dry_at", ALERT_JOIN_TOLERANCE
    )


def start_fire_weather(
    spark: SparkSession,
    wind_source: str,
    dry_source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of strong-wind alerts joined to low-humidity alerts for the same city.

    An unmatched wind alert is written immediately, and its row is replaced when a match arrives.
    """
    stream = union_wind_and_dry_alerts(
        read_observation_stream(spark, wind_source),
        read_observation_stream(spark, dry_source),
    )
    derived_table = DerivedTable(
        _WIND_AND_DRY_ALERTS,
        worst_alerts,
        FIRE_WEATHER,
        fire_weather,
        ALERT_JOIN_TOLERANCE,
    )
    return derived_table.start(stream, table, checkpoint, every)
