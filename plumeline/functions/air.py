"""Shared column expressions for the clean daily table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.numbers import finite, row_sum
from plumeline.schemas import AQI_COLUMNS, RURAL

# Astronomical winter, as inclusive (month, day) bounds.
WINTER_START = (12, 21)
WINTER_END = (3, 20)


def in_named_city() -> Column:
    """Check that `city` is neither null nor the placeholder for rural sites."""
    return F.col("city") != RURAL


def combined_aqi() -> Column:
    """Return the sum of the four pollutant AQIs, or null if any is null."""
    return row_sum(AQI_COLUMNS)


def overall_aqi() -> Column:
    """Return the overall AQI, defined as the highest finite pollutant AQI."""
    return F.greatest(*map(finite, AQI_COLUMNS))
