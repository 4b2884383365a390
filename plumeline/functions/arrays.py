"""Lookups in sorted arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.columns import ColumnOrName


def count_less_or_equal(sorted_values: Column, length: int, target: Column) -> Column:
    """Count elements <= `target` in an ascending array of size `length`, using binary search."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(length, 1).bit_length())))
    )

    def binary_search(value: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            can_advance = F.get(sorted_values, offset + step - 1) <= value
            return F.when(can_advance, offset + step).otherwise(offset)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the target as a lambda argument so it is evaluated once rather than at every step.
    return F.get(F.transform(F.array(target), binary_search), 0)


def nearest_rank_quantile(
    sorted_values: ColumnOrName, numerator: int, denominator: int
) -> Column:
    """Return the element at 1-based rank `ceil(n * numerator / denominator)`.

    Returns null for an empty array.
    """
    rank = F.ceil(F.size(sorted_values) * numerator / denominator).cast("int")
    return F.get(sorted_values, rank - 1)
