"""Streaming pipeline: one cleaner fans out to the four alerts and the windowed average."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.operators.relational import union_all
from plumeline.schemas import FEED_RECORD_SCHEMA
from plumeline.sources.stores import Store
from plumeline.sources.topics import open_topic
from plumeline.streaming.alerts import ALERTS
from plumeline.streaming.feed import start_cleaner
from plumeline.streaming.windows import WINDOW_AVERAGES_SCHEMA, start_window_averages

CLEANER_NAME = "cleaner"
WINDOW_ROUTE = "window"

ROUTES = {
    **{rule.name: rule.start for rule in ALERTS},
    WINDOW_ROUTE: start_window_averages,
}


def start_live_path(
    spark: SparkSession,
    source: str,
    clean_topic: str,
    output: str,
    checkpoint: str,
    names: Sequence[str] = (),
    every: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start the cleaner and the five routes, or only those listed in `names`.

    API responses are parsed once. Each route reads the clean topic from its own checkpoint and
    appends to its own folder or collection under `output`, so routes can be stopped and restarted
    independently. If `every` is not set, the routes start after the cleaner finishes.
    """
    if unknown := set(names) - {CLEANER_NAME, *ROUTES}:
        raise ValueError(f"there is no route named {', '.join(sorted(unknown))}")
    names = names or (CLEANER_NAME, *ROUTES)
    queries = {}
    if CLEANER_NAME in names:
        cleaner_checkpoint = f"{checkpoint}/{CLEANER_NAME}"
        queries[CLEANER_NAME] = start_cleaner(
            spark, source, clean_topic, cleaner_checkpoint, every
        )
        if not every:
            queries[CLEANER_NAME].awaitTermination()
    route_source = open_topic(clean_topic).from_beginning()
    for name, start_route in ROUTES.items():
        if name in names:
            sink = Store.at(output).child(name)
            queries[name] = start_route(
                spark, route_source, sink, f"{checkpoint}/{name}", every=every
            )
    return queries


def summarize_routes(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored row count and the sum of the route's measure, per route and state."""

    def read_route_values(
        route: str, schema: StructType | str, measure: str
    ) -> DataFrame:
        stored_df = Store.at(output).child(route).read(spark, schema)
        value = F.col(measure).cast("double")
        return stored_df.select(
            F.lit(route).alias("route"), "state", value.alias("value")
        )

    alert_dfs = [
        read_route_values(rule.name, FEED_RECORD_SCHEMA, rule.measure)
        for rule in ALERTS
    ]
    return (
        union_all(
            [
                *alert_dfs,
                read_route_values(WINDOW_ROUTE, WINDOW_AVERAGES_SCHEMA, "avg_aqi"),
            ]
        )
        .groupBy("route", "state")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )
