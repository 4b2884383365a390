"""Site address history and entity resolution of sites into physical stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.operators.components import node_id, with_components
from plumeline.operators.relational import join_summary
from plumeline.operators.series import assign_run_ids
from plumeline.schemas import SITE_KEY, SITE_DAY_KEY
from plumeline.scratch import materialize
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store


def site_address_history(daily: DataFrame) -> DataFrame:
    """Build each site's SCD Type 2 address history, from `valid_from` to `valid_to` (exclusive).

    Returning to an earlier address creates a new version. The latest version has a null `valid_to`.
    """
    site_days = (
        daily.filter(all_not_null(*SITE_DAY_KEY, "address"))
        .groupBy(*SITE_DAY_KEY)
        .agg(F.min("address").alias("address"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*SITE_KEY).orderBy("version")
    )
    return (
        assign_run_ids(
            site_days,
            SITE_KEY,
            lambda previous: F.col("address") == previous("address"),
            "version",
        )
        .groupBy(*SITE_KEY, "version", "address")
        .agg(
            F.min("date_local").alias("valid_from"),
            F.count("*").cast("int").alias("days_reported"),
        )
        .select(
            *SITE_KEY,
            "version",
            "address",
            "valid_from",
            valid_to.alias("valid_to"),
            "days_reported"
        )
    )


def store_address_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the site table with the address history built from a clean table."""
    return Store.at(output).replace(site_address_history(read_clean(spark, source)))


def site_identity_groups(daily: DataFrame) -> DataFrame:
    """Group each county's sites into stations: connected components linked by shared addresses.

    Each site is linked to one representative per address rather than to every site at that address,
    so the edge count is bounded by the number of (site, address) pairs.
    """
    site_addresses = materialize(
        daily.filter(all_not_null(*SITE_KEY))
        .groupBy(*SITE_KEY, "address")
        .agg(F.count("*").alias("rows"))
        .withColumn("node", node_id(SITE_KEY))
    )
    address_key = ["state", "county", "address"]
    valid_addresses = site_addresses.filter(F.col("address") != "")
    shared_addresses = (
        valid_addresses.groupBy(*address_key)
        .agg(F.min("node").alias("other"), F.count("*").alias("sites"))
        .filter(F.col("sites") > 1)
    )
    edges = join_summary(valid_addresses, shared_addresses, address_key).select(
        "node", "other"
    )

    sites = site_addresses.groupBy(*SITE_KEY, "node").agg(F.sum("rows").alias("rows"))
    site_components = with_components(sites, edges)
    stations = site_components.groupBy("component").agg(
        F.min("site_num").alias("station_num"),
        F.count("*").alias("station_sites"),
        F.sum("rows").alias("station_rows"),
    )
    return join_summary(site_components, stations, ["component"]).select(
        *SITE_KEY, "station_num", "station_sites", "station_rows"
    )
