"""Long-format table keyed by site, day and pollutant. Keeps partial rows that cleaning drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.cleaning.daily import cast_daily_columns
from plumeline.functions.columns import all_not_null, any_not_null
from plumeline.functions.numbers import count_true, finite
from plumeline.operators.relational import unpivot_pollutants
from plumeline.schemas import MEASURES, SITE_DAY_KEY

# Break ties between equally complete readings by the highest value, in this column order.
_TIE_BREAK_COLUMNS = ("aqi", "day_max", "mean", "hour_max")


def pollutant_long_table(raw: DataFrame) -> DataFrame:
    """Select the most complete reading per site-day and pollutant, never combining source rows.

    `readings` is the number of distinct candidate readings.
    """
    daily = cast_daily_columns(raw).filter(all_not_null(*SITE_DAY_KEY))
    candidates = (
        unpivot_pollutants(
            daily,
            SITE_DAY_KEY,
            lambda p: {name: finite(f"{p}_{name}") for name in MEASURES},
        )
        .filter(any_not_null(*MEASURES))
        .distinct()
    )
    non_null_count = count_true(map(F.isnotnull, MEASURES))
    return (
        candidates.groupBy(*SITE_DAY_KEY, "pollutant")
        .agg(
            F.max(F.struct(non_null_count, *_TIE_BREAK_COLUMNS)).alias("best"),
            F.count("*").alias("readings"),
        )
        .select(
            *SITE_DAY_KEY,
            "pollutant",
            *(f"best.{name}" for name in MEASURES),
            "readings",
        )
    )
