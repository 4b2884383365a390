"""Reports using full keys: state, county and number for sites, and state and name for cities.

Unlike the standard reports, these ignore NaN and infinite values.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.air import (
    WINTER_END,
    WINTER_START,
    combined_aqi,
    in_named_city,
)
from plumeline.functions.columns import all_of, all_not_null, ascending
from plumeline.functions.numbers import (
    finite,
    finite_mean,
    round_for_ranking,
    is_finite,
)
from plumeline.functions.times import in_annual_range
from plumeline.operators.ordered import rank_descending
from plumeline.operators.relational import (
    aggregate_by_pollutant,
    deduplicate_by_key,
    top_n_per_group,
)
from plumeline.operators.series import daily_max_aqis
from plumeline.schemas import AQI_COLUMNS, CITY_KEY, POLLUTANTS, SITE_KEY, SITE_DAY_KEY

# Inclusive upper AQI bound of each category.
AQI_CATEGORIES = {
    "good": 50,
    "moderate": 100,
    "sensitive": 150,
    "unhealthy": 200,
    "very_unhealthy": math.inf,
}

PLACE_LEVELS = ("state", "county", "city")


def sites_per_state_full_key(daily: DataFrame) -> DataFrame:
    """Count each state's distinct sites, site numbers, and numbers shared across counties."""
    site_numbers_df = (
        daily.select(*SITE_KEY)
        .distinct()
        .groupBy("state", "site_num")
        .agg(F.count("*").alias("sites"))
    )
    return site_numbers_df.groupBy("state").agg(
        F.sum("sites").alias("unique_sites"),
        F.count("*").alias("site_numbers"),
        F.count_if(F.col("sites") > 1).alias("shared_numbers"),
    )


def global_means_full_key(daily: DataFrame) -> DataFrame:
    """Compute each pollutant's mean concentration, both with sites weighted equally and pooled."""
    site_days_df = (
        daily.filter(all_not_null(*SITE_DAY_KEY))
        .groupBy(*SITE_DAY_KEY)
        .agg(*(F.min(finite(f"{p}_mean")).alias(p) for p in POLLUTANTS))
    )
    site_totals_df = site_days_df.groupBy(*SITE_KEY).agg(
        *(F.sum(p).alias(f"{p}_sum") for p in POLLUTANTS),
        *(F.count(p).alias(f"{p}_days") for p in POLLUTANTS),
    )
    return aggregate_by_pollutant(
        site_totals_df,
        [],
        lambda p: {
            "sites": F.count(f"{p}_sum"),
            "site_days": F.coalesce(F.sum(f"{p}_days"), F.lit(0)),
            "global_mean": F.avg(F.try_divide(f"{p}_sum", f"{p}_days")),
            "pooled_mean": F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_days")),
        },
    )


def top_cities_full_key(daily: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` cities per pollutant by the mean of their per-site mean AQIs."""
    site_means_df = (
        daily.filter(all_not_null(*SITE_DAY_KEY) & in_named_city())
        .groupBy("city", *SITE_DAY_KEY)
        .agg(*(F.min(finite(f"{p}_aqi")).alias(p) for p in POLLUTANTS))
        .groupBy("city", *SITE_KEY)
        .agg(*(F.avg(p).alias(p) for p in POLLUTANTS))
    )
    city_means_df = aggregate_by_pollutant(
        site_means_df, CITY_KEY, lambda p: {"sites": F.count(p), "avg_aqi": F.avg(p)}
    ).filter(F.col("sites") > 0)
    order_by = [round_for_ranking("avg_aqi").desc(), *ascending(CITY_KEY)]
    top_cities_df = top_n_per_group(city_means_df, ["pollutant"], order_by, count)
    return top_cities_df.select("pollutant", "rank", *CITY_KEY, "sites", "avg_aqi")


def state_avg_aqi_full_key(daily: DataFrame) -> DataFrame:
    """Compute each state's mean AQIs after deduplicating by full site key and date."""
    deduped_df = deduplicate_by_key(
        daily.select(*SITE_DAY_KEY, *AQI_COLUMNS), SITE_DAY_KEY
    )
    return deduped_df.groupBy("state").agg(
        F.count("*").alias("site_days"),
        *(finite_mean(aqi_col).alias(f"avg_{aqi_col}") for aqi_col in AQI_COLUMNS),
    )


def winter_city_rank(daily: DataFrame) -> DataFrame:
    """Rank all cities by mean combined AQI per winter. Winters are labeled by their end year."""
    is_eligible = (
        all_not_null(*SITE_KEY)
        & in_named_city()
        & in_annual_range("date_local", WINTER_START, WINTER_END)
        & all_of(map(is_finite, AQI_COLUMNS))
    )
    winter_year = F.year("date_local") + (F.month("date_local") == 12).cast("int")
    city_means_df = (
        daily.filter(is_eligible)
        .groupBy("city", *SITE_DAY_KEY)
        .agg(F.min(combined_aqi()).alias("combined"))
        .groupBy(winter_year.alias("winter_year"), *CITY_KEY)
        .agg(
            F.count("*").alias("site_days"), F.avg("combined").alias("avg_combined_aqi")
        )
    )
    return rank_descending(
        city_means_df, ["winter_year"], "avg_combined_aqi", tiebreak=CITY_KEY
    )


def place_rollup(daily: DataFrame) -> DataFrame:
    """Roll up yearly row counts, site counts and mean AQIs by country, state, county and city.

    Rows are pre-aggregated to site-years, so only those are expanded into the four grouping sets.
    """
    site_years_df = (
        daily.filter(all_not_null("date_local"))
        .groupBy(F.year("date_local").alias("year"), *PLACE_LEVELS, "site_num")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.sum(finite(aqi_col)).alias(f"{aqi_col}_sum")
                for aqi_col in AQI_COLUMNS
            ),
            *(
                F.count(finite(aqi_col)).alias(f"{aqi_col}_count")
                for aqi_col in AQI_COLUMNS
            ),
        )
    )
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("county") == 1, "state")
        .when(F.grouping("city") == 1, "county")
        .otherwise("city")
    )
    grouping_sets = [
        ["year", *PLACE_LEVELS[:depth]] for depth in range(len(PLACE_LEVELS) + 1)
    ]
    means = {
        f"avg_{aqi_col}": F.try_divide(
            F.sum(f"{aqi_col}_sum"), F.sum(f"{aqi_col}_count")
        )
        for aqi_col in AQI_COLUMNS
    }
    return (
        site_years_df.groupingSets(grouping_sets, "year", *PLACE_LEVELS)
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct(*SITE_KEY).alias("sites"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .select("year", "level", *PLACE_LEVELS, "row_count", "sites", *means)
    )


def county_aqi_category_days(daily: DataFrame) -> DataFrame:
    """Count days per county and year, by AQI category and by dominant pollutant."""
    aqi = F.col("aqi")
    dominant_pollutant = F.coalesce(*(F.when(F.col(p) == aqi, p) for p in POLLUTANTS))
    county_days_df = (
        daily_max_aqis(daily, ["state", "county"])
        .withColumn("aqi", F.greatest(*POLLUTANTS))
        .filter(aqi.isNotNull())
        .withColumns({"category": aqi_category(aqi), "leader": dominant_pollutant})
    )

    def count_days(column: str, label: str) -> Column:
        return F.count_if(F.col(column) == label).cast("int").alias(f"{label}_days")

    return county_days_df.groupBy(
        "state", "county", F.year("date_local").alias("year")
    ).agg(
        F.count("*").cast("int").alias("days_measured"),
        F.max(aqi).alias("max_aqi"),
        *(count_days("category", category) for category in AQI_CATEGORIES),
        *(count_days("leader", p) for p in POLLUTANTS),
    )


def aqi_category(aqi: Column) -> Column:
    return F.coalesce(
        *(
            F.when(aqi <= upper_bound, name)
            for name, upper_bound in AQI_CATEGORIES.items()
        )
    )
