"""Distinct counts, percentiles and frequent items computed from sketches and small aggregates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null, any_of
from plumeline.functions.numbers import finite
from plumeline.functions.sketches import distinct_sketch
from plumeline.operators.relational import aggregate_by_pollutant
from plumeline.schemas import CITY_KEY, SITE_DAY_KEY
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store
from plumeline.streaming.alerts import WEATHER_ALERTS

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def site_day_sketches(daily: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of distinct site-days per state and year."""
    return (
        daily.filter(all_not_null(*SITE_DAY_KEY))
        .groupBy("state", F.year("date_local").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(SITE_DAY_KEY).alias("sketch"),
        )
    )


def estimate_site_day_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct site-days per state and year, per state, and overall."""
    return sketches.rollup("state", "year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("site_days"),
    )


def estimate_site_days(spark: SparkSession, source: str, sketches: str) -> DataFrame:
    """Write a site-day sketch per state and year to `sketches` and return the estimated totals."""
    return estimate_site_day_totals(
        Store.at(sketches).replace(site_day_sketches(read_clean(spark, source)))
    )


def aqi_percentiles(daily: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the approximate median and upper percentiles of each AQI per state and year.

    Each result is an actual value from its group, with a relative rank error of at most about
    `1 / accuracy`.
    """

    def build_percentile_aggs(pollutant: str) -> dict[str, Column]:
        aqi = finite(f"{pollutant}_aqi")
        return {
            "n_values": F.count(aqi),
            "quantiles": F.percentile_approx(aqi, list(PERCENTILES.values()), accuracy),
        }

    valid_df = daily.filter(all_not_null("state", "date_local"))
    return (
        aggregate_by_pollutant(
            valid_df,
            ["state", F.year("date_local").alias("year")],
            build_percentile_aggs,
        )
        .filter(F.col("n_values") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("quantiles")
    )


def frequent_alert_cities(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the cities that account for at least `share` of all weather alerts.

    Partial aggregation per city before the shuffle makes exact counts as cheap as a sketch.
    At most `1 / share` cities can qualify, so only that many are compared with the grand total.
    """
    cleaned_df = observations.withColumn("wind_speed", finite("wind_speed"))
    alerts_df = cleaned_df.filter(
        all_not_null(*CITY_KEY) & any_of(rule.fires() for rule in WEATHER_ALERTS)
    )
    top_counts_df = (
        alerts_df.groupingSets([CITY_KEY, []], *CITY_KEY)
        .agg(F.count("*").alias("alerts"))
        .orderBy(F.desc("alerts"))
        .limit(math.ceil(1 / share) + 1)
    )
    return top_counts_df.withColumn(
        "total_alerts", F.max("alerts").over(Window.partitionBy())
    ).filter(
        all_not_null(*CITY_KEY) & (F.col("alerts") / F.col("total_alerts") >= share)
    )
