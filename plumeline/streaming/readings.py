"""Streaming jobs for deduplicated readings, latest city conditions and hourly AQI leaderboards.

The state of these jobs grows with the number of cities and never expires, so it is stored in tables
rather than executor memory. Each micro-batch is reduced to one row per key, reads only the state
rows with matching keys, and appends only the rows it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import all_not_null, ascending
from plumeline.functions.times import utc_hour
from plumeline.operators.relational import deduplicate_by_key, top_n_per_group
from plumeline.schemas import CITY_KEY, CITY_READING_KEY, OBSERVATION_SCHEMA
from plumeline.sources.logs import MergeLog, VersionedTable
from plumeline.sources.tables import cached
from plumeline.streaming.running import (
    Cells,
    DailyTableSpec,
    UpsertTableSpec,
    for_each_batch,
    read_observation_stream,
)

UNIQUE_READINGS = DailyTableSpec(OBSERVATION_SCHEMA, "observed_at")
LEADERBOARDS = UpsertTableSpec(
    "hour_start timestamp, rank int, state string, city string, messages bigint, avg_aqi double",
    "hour_start",
    keys=("hour_start", "rank"),
)

_HOUR = timedelta(hours=1)
_CITY_HOUR_KEY = ("hour_start", *CITY_KEY)
_CITY_HOUR_TOTALS = UpsertTableSpec(
    "hour_start timestamp, state string, city string, messages bigint, aqi_sum bigint",
    "hour_start",
    keys=_CITY_HOUR_KEY,
)


def first_arrivals(observations: DataFrame) -> DataFrame:
    """Keep the first message per reading. Polling resends a reading until a newer one exists."""
    readings = observations.filter(all_not_null(*CITY_READING_KEY))
    return deduplicate_by_key(
        readings, CITY_READING_KEY, ascending(["received_at", "observation_id"])
    )


def start_deduplication(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each reading exactly once, regardless of how late its duplicates arrive.

    The target table serves as the deduplication state, so reprocessing a batch is idempotent. Its
    files are never rewritten, so other streams can use it as a source.
    """
    target = UNIQUE_READINGS.at(spark, table)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(first_arrivals(batch)) as incoming:
            cells = Cells.holding(
                incoming, CITY_KEY, "observed_at", timedelta.resolution
            )
            existing = cells.picker("observed_at")(target.read(cells.days))
            target.append(incoming.join(existing, list(CITY_READING_KEY), "left_anti"))

    return for_each_batch(
        read_observation_stream(spark, source), process_batch, checkpoint, every
    )


def latest_conditions(observations: DataFrame) -> DataFrame:
    """Return the full row for the latest revision of each city's most recent reading."""
    newest_first = [
        F.desc(name) for name in ("observed_at", "received_at", "observation_id")
    ]
    return deduplicate_by_key(
        observations.filter(all_not_null(*CITY_READING_KEY)), CITY_KEY, newest_first
    )


def conditions_table(spark: SparkSession, path: str) -> MergeLog:
    return MergeLog.unpartitioned(spark, path, OBSERVATION_SCHEMA, latest_conditions)


def start_latest_conditions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each city's latest air quality and weather. Late data never replaces newer data."""
    target = conditions_table(spark, table)

    def process_batch(batch: DataFrame, _: int) -> None:
        target.add(latest_conditions(batch))

    return for_each_batch(
        read_observation_stream(spark, source), process_batch, checkpoint, every
    )


def aggregate_city_hours(observations: DataFrame) -> DataFrame:
    """Compute the message count and AQI sum per city and event-time hour."""
    return (
        observations.filter(all_not_null(*CITY_READING_KEY, "aqi"))
        .groupBy(utc_hour("observed_at").alias("hour_start"), *CITY_KEY)
        .agg(F.count("*").alias("messages"), F.sum("aqi").alias("aqi_sum"))
    )


def build_leaderboards(hourly_totals: DataFrame, count: int = 5) -> DataFrame:
    """Rank each hour's top `count` cities by mean AQI from the output of `aggregate_city_hours`."""
    means = hourly_totals.select(
        *_CITY_HOUR_KEY,
        "messages",
        (F.col("aqi_sum") / F.col("messages")).alias("avg_aqi"),
    )
    top_n = top_n_per_group(
        means, ["hour_start"], [F.desc("avg_aqi"), *ascending(CITY_KEY)], count
    )
    return top_n.select("hour_start", "rank", *CITY_KEY, "messages", "avg_aqi")


def start_leaderboards(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    count: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an hourly leaderboard of the cities with the highest mean AQI.

    Late data can move any city onto a leaderboard, so running totals for all cities and hours are
    stored with the checkpoint.
    """
    totals = _CITY_HOUR_TOTALS.at(spark, f"{checkpoint}/city-hours")
    leaderboards = LEADERBOARDS.at(spark, table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not totals.partitions():
            totals.put(aggregate_city_hours(batch), batch_id)
            leaderboards.put(build_leaderboards(totals.read(), count), batch_id)
            return
        with cached(aggregate_city_hours(batch)) as deltas:
            _add_to_totals(totals, deltas, batch_id)
            _update_leaderboards(leaderboards, totals, deltas, count, batch_id)

    return for_each_batch(
        read_observation_stream(spark, source), process_batch, checkpoint, every
    )


def _add_to_totals(totals: VersionedTable, deltas: DataFrame, batch_id: int) -> None:
    previous = _read_matching_hours(totals, deltas, CITY_KEY, before=batch_id)
    sums = [F.sum(name).alias(name) for name in ("messages", "aqi_sum")]
    totals.put(
        previous.unionByName(deltas).groupBy(*_CITY_HOUR_KEY).agg(*sums), batch_id
    )


def _update_leaderboards(
    leaderboards: VersionedTable,
    totals: VersionedTable,
    deltas: DataFrame,
    count: int,
    batch_id: int,
) -> None:
    """Re-rank each affected hour using its previously ranked cities and the updated cities.

    Other cities can only move up when a ranked city's mean AQI drops, so only those hours are
    re-ranked across all cities.
    """
    previous = _read_matching_hours(leaderboards, deltas, (), before=batch_id)
    candidate_keys = previous.select(*_CITY_HOUR_KEY).union(
        deltas.select(*_CITY_HOUR_KEY)
    )
    with cached(_read_matching_hours(totals, candidate_keys, CITY_KEY)) as candidates:
        joined = candidates.join(
            previous.select(*_CITY_HOUR_KEY, "avg_aqi"), list(_CITY_HOUR_KEY)
        )
        decreased = joined.filter(
            F.col("aqi_sum") / F.col("messages") < F.col("avg_aqi")
        )
        all_candidates = candidates.unionByName(
            _read_matching_hours(totals, decreased, ())
        ).distinct()
        leaderboards.revise(
            previous, build_leaderboards(all_candidates, count), batch_id
        )


def _read_matching_hours(
    table: VersionedTable,
    rows: DataFrame,
    keys: tuple[str, ...],
    before: int | None = None,
) -> DataFrame:
    """Read the rows of `table` that match any of `rows` on `hour_start` and `keys`."""
    cells = Cells.holding(rows, keys, "hour_start", _HOUR)
    return table.read(cells.days, cells.picker("hour_start"), before)
