"""Bivariate aggregates that return null when undefined, instead of numerical noise or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.numbers import varies


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope over non-null pairs, or null if `x` is constant."""
    return F.when(varies(F.when(y.isNotNull(), x)), F.regr_slope(y, x))


def correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's `corr` raises an error for a constant column in ANSI mode.
    """
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varies(a) & varies(b), coefficient)
