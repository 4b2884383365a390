"""Bounded-size sketches that can be stored and merged later."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB for a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(columns: Sequence[str], only: Column | None = None) -> Column:
    """Aggregate distinct values into a HyperLogLog sketch, optionally filtering rows by `only`."""
    row_hash = F.xxhash64(*columns)
    return F.hll_sketch_agg(
        row_hash if only is None else F.when(only, row_hash), SKETCH_BITS
    )
