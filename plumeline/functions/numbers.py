"""Numeric helpers that handle malformed strings, NaN and infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.columns import ColumnOrName, as_column

# Matches a decimal number, infinity or NaN. A plain cast would also accept `1d`, `2f` and `0x1p3`.
NUMBER_PATTERN = r"(?i)^\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*+\z"


def is_numeral(text: ColumnOrName) -> Column:
    return as_column(text).rlike(NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if invalid. Never raises, even in ANSI mode."""
    return F.when(is_numeral(text), as_column(text).try_cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def finite_mean(value: ColumnOrName) -> Column:
    """Return the mean of a group's finite values, or null if there are none."""
    return F.avg(finite(value))


def round_for_ranking(value: ColumnOrName) -> Column:
    """Round a computed double to remove floating-point noise caused by summation order.

    Equal results then tie, so ranking follows the tie-breaker rather than the input layout.
    """
    return F.round(value, 11)


def has_exponent(value: ColumnOrName) -> Column:
    """Check whether Spark formats a double in scientific notation."""
    magnitude = F.abs(value)
    return (
        is_finite(value) & (magnitude > 0) & ((magnitude < 1e-3) | (magnitude >= 1e7))
    )


def format_plain_decimal(value: Column) -> Column:
    """Format a finite, non-zero double with the fewest decimals (at least one) that round-trip."""
    min_decimals = F.greatest(F.floor(-F.log10(F.abs(value))), F.lit(1))
    candidates = F.transform(
        F.sequence(min_decimals, min_decimals + 18),
        lambda decimals: F.printf(F.concat(F.lit("%."), decimals, F.lit("f")), value),
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates can make it non-zero for constant input.
    """
    return F.min(value) < F.max(value)


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, map(as_column, columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return row_sum(condition.cast("int") for condition in conditions)


def is_valid_hour(value: ColumnOrName) -> Column:
    """Check whether a value is a whole number from 0 to 23."""
    return as_column(value).between(0, 23) & (as_column(value) == F.rint(value))
