"""Size thresholds for selecting execution strategies. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A positive integer limit that can be overridden by the Spark config `key`."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Bounds on the slice size of ordered operations, which is the row count per shuffle partition.
MIN_SLICE_ROWS = ConfigurableLimit("spark.plumeline.minSliceRows", 131_072)
MAX_SLICE_ROWS = ConfigurableLimit("spark.plumeline.maxSliceRows", 8_000_000)

# A join side is broadcast only if its row count is known and does not exceed this limit.
MAX_BROADCAST_ROWS = ConfigurableLimit("spark.plumeline.maxBroadcastRows", 100_000)

# Maximum number of graph edges that a task merges at a time.
MAX_MERGE_EDGES = ConfigurableLimit("spark.plumeline.maxMergeEdges", 1_000_000)

# A log partition is compacted once it contains files from more than this many writes.
LOG_FAN_IN = ConfigurableLimit("spark.plumeline.logFanIn", 16)

# Maximum number of periods for building a period-by-period matrix (11 MB at the default).
MAX_MATRIX_PERIODS = ConfigurableLimit("spark.plumeline.maxMatrixPeriods", 1200)
