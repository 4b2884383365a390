"""Type casting and validation for raw daily deliveries. All row-level, with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.columns import all_of, empty_to_null
from plumeline.functions.numbers import is_numeral, parse_number
from plumeline.functions.times import parse_date
from plumeline.schemas import MEASURE_COLUMNS, PLACE_COLUMNS

OK = "ok"


def cast_daily_columns(
    raw: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast raw rows to the 22-column clean schema. Missing or unparseable values become null."""
    return raw.select(
        *(empty_to_null(name).alias(name) for name in PLACE_COLUMNS),
        parse_date("date_local").alias("date_local"),
        *(
            parse_number(raw_name).alias(name)
            for name, raw_name in MEASURE_COLUMNS.items()
        ),
        *passthrough_cols,
    )


def clean_daily(raw: DataFrame) -> DataFrame:
    """Keep rows with all 16 measures populated and cast them to the clean schema.

    Completeness is checked on the raw strings, so a row with an unparseable measure is kept, with
    that measure set to null. Rows are not deduplicated or range-checked.
    """
    return cast_daily_columns(raw.filter(_is_complete()))


def with_verdicts(raw: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first match of: incomplete, bad_date, bad_number or ok."""
    verdict = (
        F.when(~_is_complete().eqNullSafe(True), "incomplete")
        .when(parse_date("date_local").isNull(), "bad_date")
        .when(~all_of(map(is_numeral, MEASURE_COLUMNS.values())), "bad_number")
        .otherwise(OK)
    )
    # Wrap the verdict in a generator so downstream filters don't re-evaluate the expression.
    return raw.withColumn("verdict", F.explode(F.array(verdict)))


def _is_complete() -> Column:
    """Check that no measure is null or empty, in a form that allows Parquet predicate pushdown."""
    return all_of(F.col(name) != "" for name in MEASURE_COLUMNS.values())
