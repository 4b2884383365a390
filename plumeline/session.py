"""SparkSession factories for the CLI and for local execution."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built per state and year. This threshold fits all of those groups in a hash
    # aggregate; Spark's default of 128 would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each streaming query runs in its own session. A shared class loader and a larger codegen
    # cache let the many short jobs of a local session reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    name: str = "plumeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that uses the cluster's master, memory and shuffle settings."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def get_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    core_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session(settings={**LOCAL_SETTINGS, **core_settings, **(settings or {})})
