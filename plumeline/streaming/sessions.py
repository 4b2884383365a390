"""Sessionization of each city's feed into hot spells and silences (gaps in reporting).

Each batch is pre-aggregated to a few spans per city and day before it is merged with stored state.
The merge is therefore unaffected by skew between cities, and other cities' rows are not rewritten.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.columns import all_not_null
from plumeline.functions.times import to_micros, micros_between, seconds_between
from plumeline.operators.intervals import assign_session_ids, aggregate_spans
from plumeline.operators.relational import broadcast_if_small
from plumeline.schemas import CITY_KEY, CITY_READING_KEY
from plumeline.sources.logs import MergeLog, VersionedTable
from plumeline.sources.tables import cached
from plumeline.streaming.alerts import HEAT
from plumeline.streaming.running import (
    UpsertTableSpec,
    for_each_batch,
    read_observation_stream,
    partition_day,
)

HOT_SPELL_GAP = timedelta(minutes=90)
SILENCE_THRESHOLD = timedelta(hours=3)

# Partitioned by end time, so the spells a new row can merge with are in the latest partitions.
HOT_SPELLS = UpsertTableSpec(
    "state string, city string, first_at timestamp, last_at timestamp, messages bigint, "
    "max_temperature int",
    "last_at",
    keys=(*CITY_KEY, "first_at", "last_at"),
)

_SILENCE_INTERVALS = UpsertTableSpec(
    "state string, city string, silent_from timestamp, resumed_at timestamp",
    "silent_from",
    keys=(*CITY_KEY, "silent_from"),
)
_LAST_SEEN_SCHEMA = "state string, city string, last_at timestamp"


def aggregate_heat_spans(observations: DataFrame) -> DataFrame:
    """Aggregate heat alerts into spans that each fall within a single hot spell."""
    return aggregate_spans(
        observations.filter(all_not_null(*CITY_READING_KEY) & HEAT.fires()),
        CITY_KEY,
        "observed_at",
        HOT_SPELL_GAP,
        F.count("*").alias("messages"),
        F.max("temperature").alias("max_temperature"),
    )


def merge_spans_into_spells(spells: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Sessionize new spans with existing spells, extending, merging or creating spells."""
    return (
        assign_session_ids(spells.unionByName(new_spans), CITY_KEY, HOT_SPELL_GAP)
        .groupBy(*CITY_KEY, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .drop("session")
    )


def find_mergeable_spells(
    spells_table: VersionedTable, new_spans: DataFrame, batch_id: int
) -> DataFrame:
    """Return the spells stored before `batch_id` that are within the session gap of a new span."""
    merge_ranges = new_spans.select(
        F.struct(*CITY_KEY).alias("place"),
        (F.col("first_at") - HOT_SPELL_GAP).alias("since"),
        (F.col("last_at") + HOT_SPELL_GAP).alias("until"),
    )
    range_count, first_day = merge_ranges.agg(
        F.count("*"), partition_day(F.min("since"))
    ).first()
    overlaps_range = (F.col("last_at") >= F.col("since")) & (
        F.col("first_at") <= F.col("until")
    )
    join_condition = (F.struct(*CITY_KEY) == F.col("place")) & overlaps_range

    def filter_mergeable(spells: DataFrame) -> DataFrame:
        return spells.join(
            broadcast_if_small(merge_ranges, range_count), join_condition, "left_semi"
        )

    return spells_table.read(
        {day for day in spells_table.partitions() if day >= first_day},
        filter_mergeable,
        batch_id,
    )


def start_hot_spells(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per hot spell: a session of city heat alerts at most 90 minutes apart."""
    spells_table = HOT_SPELLS.at(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_heat_spans(batch_df)) as new_spans:
            existing_spells = find_mergeable_spells(spells_table, new_spans, batch_id)
            spells_table.revise(
                existing_spells,
                merge_spans_into_spells(existing_spells, new_spans),
                batch_id,
            )

    return for_each_batch(
        read_observation_stream(spark, source), process_batch, checkpoint, every
    )


class SilenceTable:
    """Storage for silence intervals and the feed clock (the latest arrival time in the feed).

    A silence is written when it is detected and when it ends. The duration of an open silence is
    computed from the clock at read time, so the row need not be rewritten as the clock advances.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.pauses = _SILENCE_INTERVALS.at(spark, f"{path}/pauses")
        self.clock = MergeLog.unpartitioned(
            spark, f"{path}/clock", "last_at timestamp", _max_last_seen
        )

    def read(self) -> DataFrame:
        end_time = F.coalesce("resumed_at", self.clock.read().scalar())
        duration = seconds_between("silent_from", end_time)
        return self.pauses.read().withColumn("silent_seconds", duration)


def find_silences(last_seen: DataFrame, new_spans: DataFrame, now: Column) -> DataFrame:
    """Detect silences since each city's last-seen time, given the spans that arrived after it.

    A city inactive for longer than the threshold as of `now` has an open silence, with a null
    `resumed_at`. A late-arriving message can invalidate a stored silence, so such gaps are returned
    again with `is_silence` set to false.
    """
    last_seen_spans = last_seen.withColumns(
        {"first_at": F.col("last_at"), "known_until": F.col("last_at")}
    )
    all_spans = last_seen_spans.unionByName(new_spans, allowMissingColumns=True)

    city_window = Window.partitionBy(*CITY_KEY)
    is_current = F.col("last_at") >= F.coalesce(
        F.max("known_until").over(city_window), "last_at"
    )
    resumed_at = F.lead("first_at").over(city_window.orderBy("last_at"))

    def exceeds_threshold(end_time: Column) -> Column:
        return micros_between("last_at", end_time) > to_micros(SILENCE_THRESHOLD)

    is_silence = exceeds_threshold(F.col("until"))
    may_be_stored = F.isnotnull("known_until") & exceeds_threshold(now)
    return (
        all_spans.filter(all_not_null(*CITY_KEY))
        .withColumns({"is_news": is_current, "resumed_at": resumed_at})
        .withColumn("until", F.coalesce("resumed_at", now))
        .filter(F.col("is_news") & (is_silence | may_be_stored))
        .select(
            *CITY_KEY,
            F.col("last_at").alias("silent_from"),
            "resumed_at",
            is_silence.alias("is_silence"),
        )
    )


def start_silence_watch(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Record a city's silence once it exceeds three hours, and update it when the city resumes.

    Each city's messages must be ordered by arrival time. A batch only processes the cities it
    contains and those that reach the three-hour threshold as it advances the clock. Silences are
    written before the last-seen log and the clock are updated, so a replayed batch finds either the
    same silences or no closed ones.
    """
    silences = SilenceTable(spark, table)
    last_seen_log = MergeLog.unpartitioned(
        spark, f"{checkpoint}/last-signs", _LAST_SEEN_SCHEMA, _last_seen_per_city
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_spans(batch_df, CITY_KEY, "received_at", SILENCE_THRESHOLD)
        ) as new_spans:
            clock = silences.clock.entries()
            previous_time = _max_last_seen_literal(clock)
            now = _max_last_seen_literal(clock.union(new_spans.select("last_at")))
            crosses_threshold = F.col("last_at").between(
                previous_time - SILENCE_THRESHOLD, now - SILENCE_THRESHOLD
            )
            cities = last_seen_log.entries().filter(crosses_threshold).select(*CITY_KEY)
            cities = cities.union(new_spans.select(*CITY_KEY))
            cities = broadcast_if_small(cities, cities.count())
            last_seen = _last_seen_per_city(
                last_seen_log.entries().join(cities, list(CITY_KEY), "left_semi")
            )

            gaps = find_silences(last_seen, new_spans, now)
            silences.pauses.put(gaps, batch_id, withdrawn=~F.col("is_silence"))
            last_seen_log.add(_last_seen_per_city(new_spans))
            silences.clock.add(_max_last_seen(new_spans))

    return for_each_batch(
        read_observation_stream(spark, source), process_batch, checkpoint, every
    )


def _last_seen_per_city(signs: DataFrame) -> DataFrame:
    return signs.groupBy(*CITY_KEY).agg(F.max("last_at").alias("last_at"))


def _max_last_seen(signs: DataFrame) -> DataFrame:
    return signs.agg(F.max("last_at").alias("last_at"))


def _max_last_seen_literal(signs: DataFrame) -> Column:
    """Collect the maximum `last_at` and return it as a timestamp literal."""
    latest_micros = _max_last_seen(signs).select(F.unix_micros("last_at")).first()[0]
    return F.timestamp_micros(F.lit(latest_micros).cast("long"))
