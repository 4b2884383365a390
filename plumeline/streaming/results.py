"""Snapshot reads of the changelog tables maintained by streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.counters.grow_only import slot_table
from plumeline.sources.stores import Store
from plumeline.streaming import readings, sessions, spikes

# Maps each job name to a factory that opens its output table.
TABLES = {
    "aqi-jumps": spikes.AQI_JUMPS.at,
    "fire-weather": spikes.FIRE_WEATHER.at,
    "hot-spells": sessions.HOT_SPELLS.at,
    "latest-conditions": readings.conditions_table,
    "leaderboards": readings.LEADERBOARDS.at,
    "merge-counters": slot_table,
    "silent-cities": sessions.SilenceTable,
}


def current_rows(
    spark: SparkSession, job: str, table: str, output: str | None = None
) -> DataFrame:
    """Return a job's current table snapshot, exporting it as a plain table if `output` is set."""
    if job not in TABLES:
        raise ValueError(
            f"{job} keeps no log of changes; choose from {', '.join(TABLES)}"
        )
    snapshot = TABLES[job](spark, table).read()
    return Store.at(output).replace(snapshot) if output else snapshot
