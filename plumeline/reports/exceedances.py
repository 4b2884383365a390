"""Exceedance reports on daily site and city series: rolling stats, episodes, peaks, anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.air import in_named_city, overall_aqi
from plumeline.functions.arrays import nearest_rank_quantile
from plumeline.functions.columns import any_of
from plumeline.functions.numbers import finite, is_finite
from plumeline.operators.relational import unpivot_pollutants
from plumeline.operators.series import daily_max_aqis, daily_maximum, assign_run_ids
from plumeline.schemas import (
    AQI_COLUMNS,
    CITY_KEY,
    POLLUTANTS,
    SITE_KEY,
    SITE_DAY_KEY,
    UNHEALTHY_AQI,
)


def rolling_30_day_stats(daily: DataFrame, pollutant: str = "o3") -> DataFrame:
    """Return each city's daily max AQI with its mean, max and stddev over 30 calendar days."""
    aqi_col = f"{pollutant}_aqi"
    window = (
        Window.partitionBy(*CITY_KEY)
        .orderBy(F.unix_date("date_local"))
        .rangeBetween(-29, 0)
    )
    return daily_maximum(
        daily.filter(in_named_city()), CITY_KEY, finite(aqi_col), aqi_col
    ).withColumns(
        {
            "days_in_frame": F.count("*").over(window).cast("int"),
            "mean_30d": F.avg(aqi_col).over(window),
            "max_30d": F.max(aqi_col).over(window),
            "stddev_30d": F.stddev_samp(aqi_col).over(window),
        }
    )


def unhealthy_readings_by_county(
    daily: DataFrame, threshold: float = UNHEALTHY_AQI
) -> DataFrame:
    """Return each pollutant's count and max of AQI readings above `threshold`, per county name.

    Equivalent to a full outer join of four per-pollutant reports, so a null county gets one row
    for each report it appears in. Runs with one scan, one shuffle and no join.
    """
    candidates_df = daily.filter(
        any_of(F.col(aqi_col) > threshold for aqi_col in AQI_COLUMNS)
    )
    readings_df = unpivot_pollutants(
        candidates_df, ["county"], lambda p: {"aqi": f"{p}_aqi"}
    )
    unhealthy_df = readings_df.filter(is_finite("aqi") & (F.col("aqi") > threshold))

    def build_exceedance_aggs(pollutant: str) -> list[Column]:
        aqi = F.when(F.col("pollutant") == pollutant, F.col("aqi"))
        return [
            F.nullifzero(F.count(aqi)).alias(f"{pollutant}_unhealthy_rows"),
            F.max(aqi).alias(f"{pollutant}_worst_aqi"),
        ]

    null_county_key = F.when(F.isnull("county"), F.col("pollutant")).alias("unmatched")
    return (
        unhealthy_df.groupBy("county", null_county_key)
        .agg(*(column for p in POLLUTANTS for column in build_exceedance_aggs(p)))
        .drop("unmatched")
    )


def pollution_episodes(
    daily: DataFrame, threshold: float = UNHEALTHY_AQI, min_days: int = 2
) -> DataFrame:
    """Find each city's runs of consecutive days with an AQI above `threshold`, and their peaks."""
    unhealthy_df = daily.filter(in_named_city() & (overall_aqi() > threshold))
    runs_df = assign_run_ids(
        daily_maximum(unhealthy_df, CITY_KEY, overall_aqi(), "aqi"),
        CITY_KEY,
        lambda lag: F.datediff("date_local", lag("date_local")) == 1,
    )
    return (
        runs_df.groupBy(*CITY_KEY, "run")
        .agg(
            F.min("date_local").alias("start_date"),
            F.max("date_local").alias("end_date"),
            F.count("*").cast("int").alias("episode_days"),
            F.max("aqi").alias("peak_aqi"),
            F.min_by("date_local", F.struct(-F.col("aqi"), "date_local")).alias(
                "peak_date"
            ),
        )
        .filter(F.col("episode_days") >= min_days)
        .drop("run")
    )


def ozone_three_year_peaks(daily: DataFrame) -> DataFrame:
    """Return each site's annual fourth-highest daily ozone max and its three-year rolling mean.

    The mean is the standard compliance metric. It is null unless all three years are present.
    """
    fourth_highest = F.get(F.sort_array(F.collect_list("peak"), asc=False), 3)
    window = Window.partitionBy(*SITE_KEY).orderBy("year").rangeBetween(-2, 0)
    return (
        daily_maximum(daily, SITE_KEY, finite("o3_day_max"), "peak")
        .groupBy(*SITE_KEY, F.year("date_local").alias("year"))
        .agg(
            F.count("*").cast("int").alias("days_measured"),
            fourth_highest.alias("fourth_highest"),
        )
        .filter(F.col("days_measured") >= 4)
        .withColumn(
            "three_year_mean",
            F.when(
                F.count("*").over(window) == 3, F.avg("fourth_highest").over(window)
            ),
        )
    )


def seasonal_anomalies(
    daily: DataFrame, fence: float = 3.0, min_days: int = 20
) -> DataFrame:
    """Find site-days whose AQI is a high outlier for that site and month of the year.

    An outlier is more than `fence` interquartile ranges above the upper quartile. Each site and
    month has at most 31 rows per year, so the group is small enough to collect into one array.
    """
    site_months_df = (
        daily_max_aqis(daily, SITE_KEY)
        .groupBy(*SITE_KEY, F.month("date_local"))
        .agg(F.collect_list(F.struct("date_local", *POLLUTANTS)).alias("days"))
    )

    def build_series_columns(pollutant: str) -> dict[str, Column]:
        aqi_values = F.col("days")[pollutant]
        return {
            "date_local": F.col("days.date_local"),
            "aqi": aqi_values,
            "ordered": F.sort_array(F.array_compact(aqi_values)),
        }

    upper_bound = F.col("q3") + fence * (F.col("q3") - F.col("q1"))
    return (
        unpivot_pollutants(site_months_df, SITE_KEY, build_series_columns)
        .withColumns(
            {
                "q1": nearest_rank_quantile("ordered", 1, 4),
                "q3": nearest_rank_quantile("ordered", 3, 4),
            }
        )
        .filter(
            (F.size("ordered") >= min_days) & (F.array_max("ordered") > upper_bound)
        )
        .select(
            *SITE_KEY,
            "pollutant",
            "q1",
            "q3",
            F.inline(F.arrays_zip("date_local", "aqi")),
        )
        .filter(F.col("aqi") > upper_bound)
        .select(*SITE_DAY_KEY, "pollutant", "aqi", "q1", "q3")
    )
