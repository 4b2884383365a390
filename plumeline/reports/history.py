"""The ten standard reports on the clean daily table.

By default, sites are keyed by number and cities and counties by name alone, even though numbers
repeat across counties and names across states. Pass composite keys as `site_key` and `by` to
disambiguate them, or use the equivalents in `reports.places`, which always use full keys.

Means ignore nulls and propagate NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.air import (
    WINTER_END,
    WINTER_START,
    combined_aqi,
    in_named_city,
)
from plumeline.functions.columns import all_not_null, any_not_null, ascending, sort_key
from plumeline.functions.numbers import finite_mean, round_for_ranking, is_finite
from plumeline.functions.statistics import slope
from plumeline.functions.times import in_annual_range, season_of
from plumeline.operators.ordered import rank_descending, with_rolling_stddev
from plumeline.operators.relational import (
    aggregate_by_pollutant,
    unpivot_pollutants,
    mean_of_means,
    merge_key_lists,
    pivot_pollutant,
    deduplicate_by_key,
)
from plumeline.schemas import AQI_COLUMNS, POLLUTANTS, SITE_KEY

SITE_NUMBER_KEY = ("site_num",)
CITY_NAME_KEY = ("city",)


def sites_per_state(
    daily: DataFrame, site_key: Sequence[str] = SITE_NUMBER_KEY
) -> DataFrame:
    """Count the distinct sites in each state. Null counts as one distinct site."""
    sites_df = daily.select(*merge_key_lists(["state"], site_key)).distinct()
    return sites_df.groupBy("state").agg(F.count("*").alias("unique_sites"))


def global_mean(
    daily: DataFrame, pollutant: str = "no2", site_key: Sequence[str] = SITE_NUMBER_KEY
) -> DataFrame:
    """Compute the overall mean concentration, weighting sites equally.

    If a site-day has multiple readings, the minimum is used.
    """
    mean_col = f"{pollutant}_global_mean"
    site_days_df = daily.groupBy(*site_key, "date_local").agg(
        F.min(f"{pollutant}_mean").alias(mean_col)
    )
    return mean_of_means(site_days_df, inner=site_key, outer=[], value=mean_col)


def top_cities(
    daily: DataFrame,
    pollutant: str = "o3",
    count: int = 5,
    site_key: Sequence[str] = SITE_NUMBER_KEY,
    by: Sequence[str] = CITY_NAME_KEY,
) -> DataFrame:
    """Return the cities with the highest mean AQI for a pollutant, weighting sites equally."""
    aqi_col = f"{pollutant}_aqi"
    site_day_key = [*site_key, "date_local"]
    readings_df = daily.filter(in_named_city()).select(
        *merge_key_lists(site_day_key, by), aqi_col
    )
    city_means_df = mean_of_means(
        deduplicate_by_key(readings_df, site_day_key),
        inner=site_key,
        outer=by,
        value=aqi_col,
    )
    return city_means_df.orderBy(
        round_for_ranking(aqi_col).desc_nulls_last(), *ascending(by)
    ).limit(count)


def aggregate_state_site_days(
    daily: DataFrame, site_key: Sequence[str] = SITE_NUMBER_KEY
) -> DataFrame:
    """Compute each state's site-day count and mean AQIs after deduplicating by site-day."""
    site_day_key = [*site_key, "date_local"]
    deduped_df = deduplicate_by_key(
        daily.select(*merge_key_lists(site_day_key, ["state"]), *AQI_COLUMNS),
        site_day_key,
    )
    return deduped_df.groupBy("state").agg(
        F.count("*").alias("site_days"),
        *(F.avg(aqi_col).alias(f"avg_{aqi_col}") for aqi_col in AQI_COLUMNS),
    )


def state_avg_aqi(
    daily: DataFrame, site_key: Sequence[str] = SITE_NUMBER_KEY
) -> DataFrame:
    """Compute each pollutant's mean AQI per state after deduplicating by site-day."""
    return aggregate_state_site_days(daily, site_key).drop("site_days")


def winter_combined_aqi(
    daily: DataFrame,
    start: tuple[int, int] = WINTER_START,
    end: tuple[int, int] = WINTER_END,
    by: Sequence[str] = CITY_NAME_KEY,
) -> DataFrame:
    """Average the sum of the four AQIs per city within a (month, day) range, across all years."""
    site_day_key = merge_key_lists(["state", "city", "site_num", "date_local"], by)
    winter_df = daily.filter(
        in_annual_range("date_local", start, end) & in_named_city()
    )
    deduped_df = deduplicate_by_key(
        winter_df.select(*site_day_key, *AQI_COLUMNS), site_day_key
    )
    return deduped_df.groupBy(*by).agg(
        F.avg(combined_aqi()).alias("avg_combined_aqi_in_winter")
    )


def monthly_peak_trend(daily: DataFrame) -> DataFrame:
    """Average each pollutant's daily peak per year and month. Rows are not deduplicated."""
    grouped = daily.groupBy(
        F.year("date_local").alias("year"), F.month("date_local").alias("month")
    )
    return grouped.agg(
        *(F.avg(f"{p}_day_max").alias(f"{p}_day_max") for p in POLLUTANTS)
    )


def peak_hour_by_county(daily: DataFrame, by: Sequence[str] = ("county",)) -> DataFrame:
    """Return each pollutant's most frequent peak hour per county, with its count.

    Ties go to the earliest hour. A null hour is counted like any other value and can be the mode.
    """
    hours_df = unpivot_pollutants(daily, by, lambda p: {"hour": f"{p}_hour_max"})
    hour_counts_df = hours_df.groupBy(*by, "pollutant", "hour").agg(
        (-F.count("*")).alias("rarity")
    )
    mode_by_pollutant = {
        p: pivot_pollutant(p, sort_key(["rarity", "hour"])) for p in POLLUTANTS
    }
    return hour_counts_df.groupBy(*by).agg(
        *(
            column
            for p, mode in mode_by_pollutant.items()
            for column in (
                mode["hour"].alias(f"{p}_hour_max"),
                (-mode["rarity"]).alias(f"max_hour_count_{p}"),
            )
        )
    )


def rolling_stddev(
    daily: DataFrame, frame_rows: int = 30, by: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return readings with the rolling sample standard deviation of each AQI within their city.

    The window frame is measured in rows, not days. Rows where every stddev is null are dropped.
    """
    stddev_cols = [f"stddev_{p}" for p in POLLUTANTS]
    return _with_rolling_stddevs(daily, frame_rows, by).filter(
        any_not_null(*stddev_cols)
    )


def city_volatility_rank(
    daily: DataFrame, frame_rows: int = 30, by: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Rank cities by their mean rolling standard deviation for each pollutant.

    A city with a single reading has a null standard deviation and ranks last.
    """
    volatility_df = aggregate_by_pollutant(
        _with_rolling_stddevs(daily, frame_rows, by),
        by,
        lambda p: {
            "avg_stddev": finite_mean(f"stddev_{p}"),
            "measured": F.bool_or(any_not_null(*AQI_COLUMNS)),
        },
    ).filter("measured")
    ranked_df = rank_descending(volatility_df, ["pollutant"], "avg_stddev", tiebreak=by)
    return ranked_df.groupBy(*by).agg(
        *(
            pivot_pollutant(p, metric).alias(f"{metric}_{p}")
            for metric in ("avg_stddev", "rank")
            for p in POLLUTANTS
        )
    )


def state_trend(
    daily: DataFrame, pollutant: str = "no2", min_rows: int = 2
) -> DataFrame:
    """Rank states by the least-squares slope of a pollutant's AQI, in points per day.

    A state whose readings all share one date has a null slope and ranks last.
    """
    aqi_col = f"{pollutant}_aqi"
    slope_col = f"{pollutant}_slope"
    slopes_df = (
        daily.filter(all_not_null("state", "date_local") & is_finite(aqi_col))
        .groupBy("state")
        .agg(
            slope(F.col(aqi_col), F.unix_date("date_local")).alias(slope_col),
            F.count("*").alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )
    return rank_descending(slopes_df, [], slope_col, tiebreak=["state"])


def seasonal_rank(daily: DataFrame) -> DataFrame:
    """Compute mean AQIs per year and season, and rank the years within each season.

    December is assigned to the winter of its own calendar year.
    """
    seasonal_means_df = daily.groupBy(
        F.year("date_local").alias("year"), season_of("date_local").alias("season")
    ).agg(*(F.avg(aqi_col).alias(f"avg_{aqi_col}") for aqi_col in AQI_COLUMNS))

    def rank_within_season(pollutant: str) -> Column:
        order_by = [
            round_for_ranking(f"avg_{pollutant}_aqi").desc_nulls_last(),
            F.asc_nulls_last("year"),
        ]
        return F.row_number().over(Window.partitionBy("season").orderBy(*order_by))

    return seasonal_means_df.withColumns(
        {f"rank_{p}": rank_within_season(p) for p in POLLUTANTS}
    )


def _with_rolling_stddevs(
    daily: DataFrame, frame_rows: int, by: Sequence[str]
) -> DataFrame:
    """Add rolling AQI stddevs, breaking date ties by site and value for deterministic frames."""
    order_by = [
        name for name in ("date_local", *SITE_KEY, *AQI_COLUMNS) if name not in by
    ]
    measures = {f"stddev_{p}": f"{p}_aqi" for p in POLLUTANTS}
    return with_rolling_stddev(
        daily.select(*by, *order_by), by, order_by, frame_rows, measures
    )
