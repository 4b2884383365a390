"""Coverage checks that compare the network's expected and actual reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import finite
from plumeline.functions.statistics import correlation
from plumeline.operators.relational import join_all, join_summary
from plumeline.operators.series import daily_maximum
from plumeline.schemas import CITY_KEY, SITE_KEY, SITE_DAY_KEY


def site_completeness(daily: DataFrame) -> DataFrame:
    """Compute the fraction of days reported and the longest outage per site and year.

    A site is active from its first to its last reported day. A year in that range with no data
    still gets a row, and an outage that crosses a year boundary is split between the two years.
    """
    site_window = Window.partitionBy(*SITE_KEY)
    reported_years = (
        daily.filter(all_not_null(*SITE_DAY_KEY))
        .groupBy(*SITE_KEY, F.year("date_local").alias("reported_year"))
        .agg(F.sort_array(F.collect_set(F.unix_date("date_local"))).alias("days"))
        .withColumns(
            {
                "born": F.min(F.array_min("days")).over(site_window),
                "ended": F.max(F.array_max("days")).over(site_window),
                "next_year": F.lead("reported_year").over(
                    site_window.orderBy("reported_year")
                ),
            }
        )
    )

    year = F.col("year")
    end_year = F.coalesce(F.col("next_year") - 1, "reported_year")
    site_years = reported_years.withColumn(
        "year", F.explode(F.sequence("reported_year", end_year))
    ).select(
        *SITE_KEY,
        year,
        F.when(year == F.col("reported_year"), F.col("days"))
        .otherwise(F.array())
        .alias("days"),
        F.greatest("born", F.unix_date(F.make_date(year, F.lit(1), F.lit(1)))).alias(
            "first"
        ),
        F.least("ended", F.unix_date(F.make_date(year, F.lit(12), F.lit(31)))).alias(
            "last"
        ),
    )

    days_expected = F.col("last") - F.col("first") + 1
    gap_lengths = F.zip_with(
        F.array_prepend("days", F.col("first") - 1),
        F.array_append("days", F.col("last") + 1),
        lambda prev_day, next_day: next_day - prev_day - 1,
    )
    return site_years.select(
        *SITE_KEY,
        year,
        days_expected.alias("days_expected"),
        F.size("days").alias("days_reported"),
        (F.size("days") / days_expected).alias("completeness"),
        F.array_max(gap_lengths).alias("longest_gap_days"),
    )


def fill_short_gaps(
    daily: DataFrame, measure: str = "no2_aqi", max_gap_days: int = 5
) -> DataFrame:
    """Linearly interpolate short gaps in each site's daily series, flagging new rows as `filled`."""
    date_window = Window.partitionBy(*SITE_KEY).orderBy("date_local")
    value = F.col(measure)
    step = F.col("step")
    span = F.col("span")
    last_step = F.when(span <= max_gap_days + 1, span - 1).otherwise(0)
    interpolated = value + (F.col("next_value") - value) * step / span
    return (
        daily_maximum(daily, SITE_KEY, finite(measure), measure)
        .withColumns(
            {
                "span": F.datediff(
                    F.lead("date_local").over(date_window), "date_local"
                ),
                "next_value": F.lead(measure).over(date_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))
        .select(
            *SITE_KEY,
            F.date_add("date_local", step).alias("date_local"),
            F.when(step == 0, value).otherwise(interpolated).alias(measure),
            (step > 0).alias("filled"),
        )
    )


def site_redundancy(
    daily: DataFrame, pollutant: str = "no2", min_days: int = 30
) -> DataFrame:
    """Compare each site's AQI with the same-day mean of the other sites in its county.

    A site that its peers predict well adds little to the network. The leave-one-out mean is derived
    from the county total minus the site's own value, which avoids a pairwise self-join.
    """
    aqi = F.col("aqi")
    county_day_key = ["state", "county", "date_local"]
    site_days = daily_maximum(daily, SITE_KEY, finite(f"{pollutant}_aqi"), "aqi")
    county_totals = (
        site_days.groupBy(*county_day_key)
        .agg(F.sum(aqi).alias("total"), F.count("*").alias("sites"))
        .filter(F.col("sites") > 1)
    )
    peer_mean = (F.col("total") - aqi) / (F.col("sites") - 1)
    return (
        join_summary(site_days, county_totals, county_day_key)
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("shared_days"),
            correlation(aqi, peer_mean).alias("correlation"),
            F.avg(aqi - peer_mean).alias("bias"),
            F.avg(F.abs(aqi - peer_mean)).alias("mean_difference"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def location_coverage(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Classify each polled or observed location as `reporting`, `silent` or `unlisted`."""
    location_counts = (
        locations.filter(all_not_null(*CITY_KEY))
        .groupBy(*CITY_KEY)
        .agg(F.count("*").alias("times_listed"))
    )
    observation_stats = (
        observations.filter(all_not_null(*CITY_KEY))
        .groupBy(*CITY_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("observed_at").alias("readings"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    status = (
        F.when(F.isnull("messages"), "silent")
        .when(F.isnull("times_listed"), "unlisted")
        .otherwise("reporting")
    )
    count_cols = ("times_listed", "messages", "readings")
    return join_all([location_counts, observation_stats], CITY_KEY).select(
        *CITY_KEY,
        status.alias("status"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
        "last_observed_at",
    )
