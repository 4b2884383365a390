"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from plumeline.cleaning import queries as cleaning
from plumeline.counters import queries as counters
from plumeline.models import queries as models
from plumeline.plans import queries as plans
from plumeline.quality import queries as quality
from plumeline.reports import queries as reports
from plumeline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    modules = (cleaning, reports, quality, models, counters, streaming, plans)
    return {
        name: query for module in modules for name, query in queries_of(module).items()
    }


def queries_of(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on the tables in a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
