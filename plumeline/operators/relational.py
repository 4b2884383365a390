"""Deduplication, top-N, two-level means, joins and reshaping."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.functions.columns import ColumnOrName, all_of, as_column, ascending
from plumeline.schemas import POLLUTANTS
from plumeline.settings import MAX_BROADCAST_ROWS


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each input partition sends at most `count`
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` (default: non-key columns, ascending).

    Unlike `dropDuplicates`, the result doesn't depend on partitioning or input order.
    """
    order_by = order_by or ascending(name for name in df.columns if name not in keys)
    if not order_by:
        return df.distinct()
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def mean_of_means(
    df: DataFrame, inner: Sequence[str], outer: Sequence[str], value: str
) -> DataFrame:
    """Average `value` per `outer` group, weighting each `inner` group equally."""
    inner_means = df.groupBy(*merge_key_lists(outer, inner)).agg(
        F.avg(value).alias(value)
    )
    return inner_means.groupBy(*outer).agg(F.avg(value).alias(value))


def merge_key_lists(*key_lists: Sequence[str]) -> list[str]:
    """Concatenate key lists, removing duplicates and preserving order."""
    return list(dict.fromkeys(name for keys in key_lists for name in keys))


def join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames on `keys`, keeping one copy of each join key. Null keys never match."""
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys` in a way that allows skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The final aggregation would run in the join's stage and prevent that. Rebalancing the
    aggregate, which is cheap with one row per key, moves it to a separate stage.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit, else return `df` unchanged."""
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS.get(df.sparkSession) else df
    )


def unpivot_pollutants(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    values_fn: Callable[[str], Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot each row into four, with `pollutant` and the columns from `values_fn(pollutant)`.

    Jobs aggregate the wide table first where possible, so only aggregated rows are expanded.
    """
    structs = [
        F.struct(
            F.lit(pollutant).alias("pollutant"),
            *(
                as_column(value).alias(name)
                for name, value in values_fn(pollutant).items()
            ),
        )
        for pollutant in POLLUTANTS
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def aggregate_by_pollutant(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    agg_fn: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute `agg_fn(pollutant)` per group and pollutant, using a single wide aggregation."""
    agg_exprs = {pollutant: agg_fn(pollutant) for pollutant in POLLUTANTS}
    wide_df = df.groupBy(*keys).agg(
        *(
            expr.alias(f"_{p}_{name}")
            for p in POLLUTANTS
            for name, expr in agg_exprs[p].items()
        )
    )
    return unpivot_pollutants(
        wide_df,
        wide_df.columns[: len(keys)],
        lambda p: {name: f"_{p}_{name}" for name in agg_exprs[p]},
    )


def pivot_pollutant(pollutant: str, value: ColumnOrName) -> Column:
    """Return an aggregate that pivots one pollutant to a column, taking its minimum `value`."""
    return F.min(F.when(F.col("pollutant") == pollutant, as_column(value)))


def with_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Prepend a unique, non-negative 64-bit ID column without a shuffle.

    The IDs depend on partitioning and row order, so write the result before referencing them.
    """
    return df.select(F.monotonically_increasing_id().alias(id_col), "*")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, so its size is known at planning time."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_cols).limit(0)
    columns = dict(zip(schema.names, map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(columns), schema)
