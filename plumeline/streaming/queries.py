"""Queries that run the streaming jobs to completion on the tables in a data directory.

Each query writes to the shared scratch directory and returns the final contents of its sink.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.schemas import FEED_RECORD_SCHEMA
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import read_table, table_path
from plumeline.sources.stores import Store
from plumeline.sources.topics import FolderTopic, format_messages_as_text
from plumeline.streaming import alerts, codec, feed, readings, sessions, spikes, windows
from plumeline.streaming.running import await_all


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-field feed record published for each API response."""
    topic = _run_stream_job(feed.start_cleaner, spark, data_dir, "api_messages")
    return codec.from_messages(FolderTopic(topic).read(spark))


def quarantine_failed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each API response, whether published or quarantined."""
    work_dir = new_scratch_path(spark, "quarantine")
    source = table_path(data_dir, "api_messages")
    topic = f"{work_dir}/ok"
    quarantine = f"{work_dir}/failed"
    queries = feed.start_quarantining_cleaner(
        spark, source, topic, quarantine, f"{work_dir}/positions"
    )
    await_all(queries.values())
    published = codec.from_messages(
        FolderTopic(topic).read(spark), ["message_id"], ["timestamp"]
    )
    quarantined = Store.at(quarantine).read(spark, codec.QUARANTINE_SCHEMA)
    return published.select(
        "message_id", F.lit("ok").alias("verdict"), "timestamp"
    ).unionByName(
        quarantined.select("message_id", "verdict", "error_message"),
        allowMissingColumns=True,
    )


def to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored observations to the clean topic and return the published messages."""
    topic = new_scratch_path(spark, "replay")
    feed.replay_observations(spark, table_path(data_dir, "observations"), topic)
    return format_messages_as_text(FolderTopic(topic).read(spark), "observation_id")


def archive_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clean topic as a typed table partitioned by date and return its rows."""
    archive = _run_stream_job(feed.start_archive, spark, data_dir, "feed_messages")
    schema = feed.to_archive_rows(read_table(spark, data_dir, "feed_messages")).schema
    return Store.at(archive).read(spark, schema)


def aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live records with an AQI above 10."""
    return _alerts(alerts.HIGH_AQI, spark, data_dir)


def heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live records with a temperature above 30 degrees Celsius."""
    return _alerts(alerts.HEAT, spark, data_dir)


def low_humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live records with humidity below 30 percent."""
    return _alerts(alerts.LOW_HUMIDITY, spark, data_dir)


def strong_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live records with a wind speed above 15 metres per second."""
    return _alerts(alerts.STRONG_WIND, spark, data_dir)


def stream_above_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings above their city's historical AQI baseline for that calendar month."""
    work_dir = new_scratch_path(spark, "above-history")
    source = table_path(data_dir, "observations")
    baselines = f"{work_dir}/usual"
    sink = f"{work_dir}/sink"
    alerts.store_baselines(spark, table_path(data_dir, "daily_history"), baselines)
    await_all(
        [
            alerts.start_above_history(
                spark, source, baselines, sink, f"{work_dir}/checkpoint"
            )
        ]
    )
    return Store.at(sink).read(spark, alerts.ABOVE_BASELINE_SCHEMA)


def windowed_avg_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean AQI per state for each closed ten-minute window."""
    sink = _run_stream_job(
        windows.start_window_averages, spark, data_dir, "feed_messages"
    )
    return Store.at(sink).read(spark, windows.WINDOW_AVERAGES_SCHEMA).drop("messages")


def stream_sliding_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's AQI over one-hour windows that slide every ten minutes."""
    table = _run_stream_job(windows.start_sliding_aqi, spark, data_dir)
    return windows.SLIDING_AQI.at(spark, table).read()


def stream_approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly counts of reporting cities and cities with unhealthy air."""
    table = _run_stream_job(windows.start_active_cities, spark, data_dir)
    return windows.ACTIVE_CITIES.at(spark, table).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics for failed API calls and ingestion lag."""
    table = _run_stream_job(windows.start_feed_health, spark, data_dir)
    return windows.FEED_HEALTH.at(spark, table).read()


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated live readings, keeping the first arrival of each."""
    table = _run_stream_job(readings.start_deduplication, spark, data_dir)
    return readings.UNIQUE_READINGS.at(spark, table).read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest air quality and weather for each city."""
    table = _run_stream_job(readings.start_latest_conditions, spark, data_dir)
    return readings.conditions_table(spark, table).read()


def stream_hourly_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the highest mean AQI in each hour."""
    table = _run_stream_job(readings.start_leaderboards, spark, data_dir)
    return readings.LEADERBOARDS.at(spark, table).read()


def stream_aqi_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose AQI is more than 10 points above the city's previous reading."""
    table = _run_stream_job(spikes.start_aqi_jumps, spark, data_dir)
    return spikes.AQI_JUMPS.at(spark, table).read()


def stream_dry_wind_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join strong-wind alerts to low-humidity alerts for the same city within three hours."""
    source = table_path(data_dir, "observations")
    work_dir = new_scratch_path(spark, "fire-weather")
    table = f"{work_dir}/sink"
    await_all(
        [
            spikes.start_fire_weather(
                spark, source, source, table, f"{work_dir}/checkpoint"
            )
        ]
    )
    return spikes.FIRE_WEATHER.at(spark, table).read()


def stream_heat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's continuous periods of high temperature."""
    table = _run_stream_job(sessions.start_hot_spells, spark, data_dir)
    return sessions.HOT_SPELLS.at(spark, table).read()


def stream_silent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than three hours in each city's feed."""
    table = _run_stream_job(sessions.start_silence_watch, spark, data_dir)
    return sessions.SilenceTable(spark, table).read()


def _alerts(rule: alerts.AlertRule, spark: SparkSession, data_dir: str) -> DataFrame:
    return Store.at(_run_stream_job(rule.start, spark, data_dir, "feed_messages")).read(
        spark, FEED_RECORD_SCHEMA
    )


def _run_stream_job(
    start: Callable[[SparkSession, str, str, str], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    source: str = "observations",
) -> str:
    """Run a job over an entire table from a new checkpoint and return the output path."""
    work_dir = new_scratch_path(spark, "stream")
    await_all(
        [
            start(
                spark,
                table_path(data_dir, source),
                f"{work_dir}/sink",
                f"{work_dir}/checkpoint",
            )
        ]
    )
    return f"{work_dir}/sink"
