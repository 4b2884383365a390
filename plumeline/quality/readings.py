"""Checks for unparseable, duplicate, implausible and stuck readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import (
    all_of,
    all_not_null,
    any_of,
    is_missing,
    sort_key,
)
from plumeline.functions.numbers import (
    count_true,
    finite,
    is_valid_hour,
    is_finite,
    parse_number,
)
from plumeline.operators.ordered import split_hot_groups
from plumeline.operators.relational import (
    unpivot_pollutants,
    deduplicate_by_key,
    create_local_df,
)
from plumeline.operators.series import assign_run_ids
from plumeline.schemas import MEASURE_COLUMNS, MEASURES, SITE_KEY, SITE_DAY_KEY
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Count missing, finite, non-finite and unparseable values per measure in a raw delivery.

    `sole_missing` counts the rows the cleaner drops because only this measure is missing.
    """
    measure_cols = list(MEASURE_COLUMNS.values())
    has_one_missing = count_true(map(is_missing, measure_cols)) == 1
    long_df = (
        raw.select(*measure_cols, has_one_missing.alias("is_sole_gap"))
        .unpivot("is_sole_gap", measure_cols, "column_name", "text")
        .withColumns({"is_missing": is_missing("text"), "number": parse_number("text")})
    )
    missing = F.col("is_missing")
    conditions = {
        "missing": missing,
        "finite": is_finite("number"),
        "non_finite": ~is_finite("number"),
        "unreadable": ~missing & F.isnull("number"),
        "sole_missing": missing & F.col("is_sole_gap"),
    }
    # Placeholders give each measure a row even if the delivery is empty, without affecting counts.
    placeholders = create_local_df(
        raw.sparkSession, [(name,) for name in measure_cols], "column_name string"
    )
    return (
        long_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(finite("number")).alias("min_value"),
            F.max(finite("number")).alias("max_value"),
        )
    )


def one_per_site_day(daily: DataFrame) -> DataFrame:
    """Deduplicate to each site-day's smallest row, counting its `copies` and distinct `versions`.

    Most site-days have a single row, so pre-aggregation saves little and costs a second shuffle.
    It is used only for skewed sites that may be too large for one task. The rest are shuffled once.
    """
    value_cols = [name for name in daily.columns if name not in SITE_DAY_KEY]
    regular_df, hot_df = split_hot_groups(daily, SITE_KEY)
    return _deduplicate_by_sorting(regular_df, value_cols).unionByName(
        _deduplicate_by_aggregation(hot_df, value_cols)
    )


def broken_rules() -> dict[str, Column]:
    """Map each validation rule for a pollutant's four measures to its violation condition."""
    mean, day_max, hour_max, aqi = map(finite, MEASURES)
    return {
        "not_finite": ~all_not_null(mean, day_max, hour_max, aqi),
        "negative": F.least(mean, day_max, aqi) < 0,
        "mean_above_max": mean > day_max,
        "bad_hour": ~is_valid_hour(hour_max),
    }


def find_rule_violations(daily: DataFrame) -> DataFrame:
    """Return each invalid row once per affected pollutant, with rule names in `broken_rules`."""
    rules = broken_rules()
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return (
        _unpivot_readings(daily, keep=daily.columns)
        .filter(any_of(rules.values()))
        .select(*daily.columns, "pollutant", violated_rules.alias("broken_rules"))
    )


def rule_counts(daily: DataFrame) -> DataFrame:
    """Count total rows and violations of each rule, per state and pollutant."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in broken_rules().items()
    ]
    grouped = _unpivot_readings(daily, keep=["state"]).groupBy("state", "pollutant")
    return grouped.agg(F.count("*").alias("row_count"), *counts)


def check_measures(spark: SparkSession, source: str, review: str) -> DataFrame:
    """Overwrite the review table with a clean table's invalid rows and return violation counts."""
    daily = read_clean(spark, source)
    Store.at(review).replace(find_rule_violations(daily))
    return rule_counts(daily)


def stuck_sensor_runs(
    daily: DataFrame, pollutant: str = "no2", min_days: int = 5
) -> DataFrame:
    """Find runs of reporting days on which a site reported an identical mean and peak.

    Days without a reading don't break a run. A healthy sensor starts a new run nearly every day,
    so short runs are filtered out while the rows are still sorted, and only long runs are grouped.
    """
    reading_cols = [f"{pollutant}_mean", f"{pollutant}_day_max"]
    valid_df = daily.filter(
        all_not_null(*SITE_DAY_KEY) & all_of(map(is_finite, reading_cols))
    )
    runs = assign_run_ids(
        deduplicate_by_key(valid_df.select(*SITE_DAY_KEY, *reading_cols), SITE_DAY_KEY),
        SITE_KEY,
        lambda previous: all_of(F.col(name) == previous(name) for name in reading_cols),
    )
    # Keep rows with at least `lag_offset` predecessors in their run, along with the lagged date.
    lag_offset = max(min_days - 1, 0)
    date_window = Window.partitionBy(*SITE_KEY).orderBy("date_local")
    is_long_run = F.lag("run", lag_offset).over(date_window) == F.col("run")
    return (
        runs.withColumn(
            "since",
            F.when(is_long_run, F.lag("date_local", lag_offset).over(date_window)),
        )
        .filter(all_not_null("since"))
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("since").alias("first_date"),
            F.max("date_local").alias("last_date"),
            (F.count("*") + lag_offset).cast("int").alias("run_days"),
            *(F.min(name).alias(name) for name in reading_cols),
        )
        .drop("run")
    )


def _unpivot_readings(daily: DataFrame, keep: Sequence[str]) -> DataFrame:
    return unpivot_pollutants(
        daily, keep, lambda p: {name: f"{p}_{name}" for name in MEASURES}
    )


def _deduplicate_by_sorting(daily: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sort each site-day descending and keep the last (smallest) row, whose ranks are the counts."""
    desc_window = Window.partitionBy(*SITE_DAY_KEY).orderBy(
        *map(F.desc_nulls_first, value_cols)
    )
    window_cols = {
        "copies": F.row_number().over(desc_window).cast("bigint"),
        "versions": F.dense_rank().over(desc_window).cast("bigint"),
        "_is_last": F.lead(F.lit(False), default=True).over(desc_window),
    }
    # Adding zero normalizes -0.0 to 0.0, as `groupBy` does.
    normalized_cols = {
        name: F.col(name) + 0.0 for name, dtype in daily.dtypes if dtype == "double"
    }
    return (
        daily.withColumns(window_cols)
        .filter("_is_last")
        .drop("_is_last")
        .withColumns(normalized_cols)
    )


def _deduplicate_by_aggregation(
    daily: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate in two stages, with partial aggregation so no task gets all copies or versions."""
    return (
        daily.groupBy(*daily.columns)
        .count()
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.min(sort_key(value_cols)).alias("kept"),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select(
            *(
                name if name in SITE_DAY_KEY else f"kept.{name}"
                for name in daily.columns
            ),
            "copies",
            "versions",
        )
    )
