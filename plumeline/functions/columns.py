"""Null handling, ordering and labelling of columns of any type."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this doesn't treat NaN as missing."""
    return all_of(F.isnotnull(column) for column in columns)


def any_not_null(*columns: ColumnOrName) -> Column:
    """Check that at least one column is non-null. NaN counts as non-null."""
    return any_of(F.isnotnull(column) for column in columns)


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not missing."""
    return F.isnull(text) | (as_column(text) == "")


def empty_to_null(text: ColumnOrName) -> Column:
    return F.when(as_column(text) != "", as_column(text))


def ascending(names: Iterable[str]) -> list[Column]:
    """Return the standard sort order: strings by code point, NaN after numbers, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def sort_key(names: Sequence[str]) -> Column:
    """Build a struct that sorts like `ascending(names)` and includes each column as a field."""
    return F.struct(
        *(
            field
            for name in names
            for field in (F.isnull(name).alias(f"{name}_is_null"), name)
        )
    )


def label_ranges(
    value: Column, ranges: Mapping[str, tuple[float, float]], default: str | None = None
) -> Column:
    """Return the label of the first inclusive range containing `value`, otherwise `default`."""
    matches = [
        F.when(value.between(low, high), label) for label, (low, high) in ranges.items()
    ]
    return F.coalesce(*matches, F.lit(default))
