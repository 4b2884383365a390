"""Pollution patterns by hour, week, year and wind direction, and pollutant correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.geo import compass_point
from plumeline.functions.numbers import finite, finite_mean, is_valid_hour, is_finite
from plumeline.functions.statistics import correlation, slope
from plumeline.functions.times import season_of
from plumeline.operators.relational import (
    aggregate_by_pollutant,
    unpivot_pollutants,
    deduplicate_by_key,
)
from plumeline.operators.series import daily_max_aqis
from plumeline.schemas import (
    CITY_KEY,
    CITY_READING_KEY,
    POLLUTANTS,
    SITE_KEY,
    SITE_DAY_KEY,
)


def peak_hour_profile(daily: DataFrame) -> DataFrame:
    """Compute the distribution of daily peaks over all 24 hours per state, season and pollutant."""
    group_key = ["state", "season", "pollutant"]
    valid_df = daily.filter(all_not_null("state", "date_local"))
    hours_df = unpivot_pollutants(
        valid_df.withColumn("season", season_of("date_local")),
        ["state", "season"],
        lambda p: {"hour": f"{p}_hour_max"},
    )
    peak_count = F.coalesce(F.try_element_at("tally", "peak_hour"), F.lit(0))
    return (
        hours_df.filter(is_valid_hour("hour"))
        .groupBy(*group_key, F.col("hour").cast("int").alias("hour"))
        .count()
        .groupBy(*group_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "tally"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("peak_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            *group_key,
            "peak_hour",
            peak_count.alias("peaks"),
            (peak_count / F.col("total")).alias("share"),
        )
    )


def weekend_effect(daily: DataFrame) -> DataFrame:
    """Compare weekend AQI with that of the preceding workdays, per state and pollutant.

    A drop suggests traffic as the source. Only site-weeks with both workday and weekend readings
    are compared, so seasonality and the mix of sites cannot confound the result.
    """
    weekday = F.weekday("date_local")
    site_week_key = [*SITE_KEY, "monday"]
    site_days_df = daily_max_aqis(daily, SITE_KEY).withColumn(
        "monday", F.date_sub("date_local", weekday)
    )
    # Repartition first: a week's days are spread across partitions, so partial aggregation would
    # barely reduce the data and each task would hold an aggregation buffer for nearly every row.
    site_weeks_df = aggregate_by_pollutant(
        site_days_df.repartition(*site_week_key),
        site_week_key,
        lambda p: {
            "workdays": F.avg(F.when(weekday < 5, F.col(p))),
            "weekend": F.avg(F.when(weekday >= 5, F.col(p))),
        },
    )
    workday_avg = F.avg("workdays")
    weekend_avg = F.avg("weekend")
    return (
        site_weeks_df.filter(all_not_null("workdays", "weekend"))
        .groupBy("state", "pollutant")
        .agg(
            F.count("*").alias("site_weeks"),
            workday_avg.alias("workday_aqi"),
            weekend_avg.alias("weekend_aqi"),
            F.try_divide(100 * (weekend_avg - workday_avg), workday_avg).alias(
                "change_pct"
            ),
        )
    )


def year_over_year_change(daily: DataFrame) -> DataFrame:
    """Compare each state's monthly mean AQIs with the same month exactly one year earlier."""
    monthly_df = aggregate_by_pollutant(
        daily.filter(all_not_null("state", "date_local")),
        [
            "state",
            F.year("date_local").alias("year"),
            F.month("date_local").alias("month"),
        ],
        lambda p: {"avg_aqi": finite_mean(f"{p}_aqi")},
    ).filter(all_not_null("avg_aqi"))
    previous_year_window = (
        Window.partitionBy("state", "pollutant", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    change = F.col("avg_aqi") - F.col("previous_avg_aqi")
    return (
        monthly_df.select("state", "pollutant", "year", "month", "avg_aqi")
        .withColumn("previous_avg_aqi", F.max("avg_aqi").over(previous_year_window))
        .withColumn("change", change)
        .withColumn("change_pct", F.try_divide(100 * change, "previous_avg_aqi"))
    )


def pollutant_correlations(daily: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the pollutants' daily mean concentrations per state."""

    def build_pair_stats(pollutant_a: str, pollutant_b: str) -> Column:
        a, b = F.col(pollutant_a), F.col(pollutant_b)
        return F.struct(
            F.lit(pollutant_a).alias("pollutant_a"),
            F.lit(pollutant_b).alias("pollutant_b"),
            F.count_if(all_not_null(a, b)).alias("n_rows"),
            correlation(a, b).alias("correlation"),
        )

    return (
        daily.filter(all_not_null("state"))
        .select("state", *(finite(f"{p}_mean").alias(p) for p in POLLUTANTS))
        .groupBy("state")
        .agg(
            F.array(
                *(build_pair_stats(*pair) for pair in combinations(POLLUTANTS, 2))
            ).alias("pairs")
        )
        .select("state", F.inline("pairs"))
    )


def site_slopes(daily: DataFrame, min_rows: int = 2) -> DataFrame:
    """Compute the least-squares slope of each pollutant's AQI per site, in points per day."""

    def build_trend_aggs(pollutant: str) -> dict[str, Column]:
        aqi = finite(f"{pollutant}_aqi")
        measured_date = F.when(aqi.isNotNull(), F.col("date_local"))
        return {
            "n_rows": F.count(aqi),
            "first_date": F.min(measured_date),
            "last_date": F.max(measured_date),
            "slope": slope(aqi, F.unix_date("date_local")),
        }

    valid_df = daily.filter(all_not_null(*SITE_DAY_KEY))
    return aggregate_by_pollutant(valid_df, SITE_KEY, build_trend_aggs).filter(
        F.col("n_rows") >= min_rows
    )


def pollution_rose(observations: DataFrame) -> DataFrame:
    """Aggregate each city's AQI by wind direction, using the latest version of each reading."""
    valid_df = observations.filter(
        all_not_null(*CITY_READING_KEY, "aqi")
        & is_finite("wind_speed")
        & (F.col("wind_speed") >= 0)
        & F.col("wind_direction").between(0, 360)
    )
    latest_df = deduplicate_by_key(
        valid_df, CITY_READING_KEY, [F.desc("received_at"), F.desc("observation_id")]
    )
    sector = F.when(F.col("wind_speed") == 0, "calm").otherwise(
        compass_point(F.col("wind_direction"))
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy(*CITY_KEY))
    return (
        latest_df.groupBy(*CITY_KEY, sector.alias("sector"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .select(
            *CITY_KEY, "sector", "readings", share.alias("share"), "avg_aqi", "max_aqi"
        )
    )
