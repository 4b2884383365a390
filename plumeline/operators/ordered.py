"""Windows, running totals and ranks over groups too large for one task.

A Spark window sends a whole group to one task. These operators do the same for regular groups,
which are hash-partitioned into slices. Hot groups are range-partitioned by sort order into further
slices, regardless of group boundaries, and each slice gets what it needs from the preceding ones: a
few overlap rows for a trailing frame, or an offset for a running total. Slices have a bounded size,
so their number grows with the table.

As in Spark's own sort, the boundaries come from a sample, which affects task balance but never the
result. A table with fewer rows than two slices is not sliced.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plumeline.functions.arrays import count_less_or_equal
from plumeline.functions.columns import ascending, sort_key
from plumeline.functions.numbers import round_for_ranking, is_finite
from plumeline.operators.relational import broadcast_if_small, join_null_safe
from plumeline.scratch import materialize, materialize_and_count
from plumeline.settings import MAX_SLICE_ROWS, MIN_SLICE_ROWS

SAMPLES_PER_SLICE = 256
# Approximate number of sampled keys each task sorts when computing slice boundaries.
PROBES_PER_TASK = 1 << 20
# A group is hot if it would fill more than this fraction of a slice.
HOT_GROUP_FRACTION = 1 / 8

_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class _SkewProfile:
    """Which groups are hot, and how many slices the hot and regular groups need."""

    group: Column
    is_hot: Column
    hot_rows: int
    hot_slices: int
    plain_slices: int


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range partition boundaries for the hot groups, as array literals of sort `key` values.

    Slice `i + 1` begins at `starts[i]`. The range from `lead_ins[i]` up to there contains at least
    the requested number of overlap rows. Slices for regular groups are numbered after the hot ones.
    """

    census: _SkewProfile
    count: int
    key: Column
    starts: Column
    lead_ins: Column
    has_oversized_tie: bool

    @property
    def slices(self) -> int:
        return self.count + 1 + self.census.plain_slices

    def home_slice(self) -> Column:
        hot_slice = count_less_or_equal(self.starts, self.count, self.key)
        regular_slice = (
            self.count + 1 + F.pmod(self.census.group, F.lit(self.census.plain_slices))
        )
        return (
            F.when(self.census.is_hot, hot_slice).otherwise(regular_slice).cast("int")
        )


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    frame_rows: int,
    aggregates: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add aggregates over each row and up to `frame_rows - 1` preceding rows in its group.

    Groups are sorted by `order` ascending, nulls last. The last rows of each hot slice are
    replicated to the next one as overlap, so the table is shuffled once. `rows` must be
    deterministic across evaluations. Passing its `row_count`, if known, saves a Spark job.

    Spark recomputes `aggregates` over the whole frame for every row. Counts and integer sums are
    cheaper as `totals`, each of which is computed as the difference of two running totals.
    """
    if frame_rows < 1:
        raise ValueError(f"a frame needs at least one row, got {frame_rows}")
    overlap = frame_rows - 1
    totals = totals or {}
    output_cols = [*rows.columns, *aggregates, *totals]

    def apply_window(
        partitioned_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = _ordered_window(partition_cols, order)
        frame = window.rowsBetween(-overlap, 0)
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        before_frame = window.rowsBetween(Window.unboundedPreceding, -frame_rows)
        new_cols = {
            name: aggregate.over(frame) for name, aggregate in aggregates.items()
        }
        for name, total in totals.items():
            new_cols[name] = total.over(cumulative) - F.coalesce(
                total.over(before_frame), F.lit(0)
            )
        # Sort explicitly: the window's own sort would also buffer the computed aggregate arguments.
        return partitioned_df.sortWithinPartitions(
            *partition_cols, *ascending(order)
        ).withColumns(new_cols)

    skew_profile = _profile_skew(
        rows, keys, rows.count() if row_count is None else row_count
    )
    if skew_profile is None:
        return apply_window(rows.repartition(*keys) if keys else rows, keys).select(
            *output_cols
        )
    if totals:
        # A window buffers its whole group with the totals' arguments, and a hot slice is one group.
        skew_profile = replace(skew_profile, hot_slices=2 * skew_profile.hot_slices)

    boundaries = _find_slice_boundaries(rows, skew_profile, [*keys, *order], overlap)
    if boundaries.has_oversized_tie:
        # A boundary can't split equal sort keys. Add a tiebreaker ID, materialized to keep it stable.
        hot_df = rows.filter(skew_profile.is_hot).withColumn(
            "_copy", F.monotonically_increasing_id()
        )
        hot_df, order = materialize(hot_df), [*order, "_copy"]
        boundaries = _find_slice_boundaries(
            hot_df, skew_profile, [*keys, *order], overlap
        )
        rows = hot_df.unionByName(
            rows.filter(~skew_profile.is_hot), allowMissingColumns=True
        )

    home_slice = F.col("_home")
    in_overlap = (home_slice < boundaries.count) & (
        boundaries.key >= F.get(boundaries.lead_ins, home_slice)
    )
    target_slices = F.when(in_overlap, F.array(home_slice, home_slice + 1)).otherwise(
        F.array(home_slice)
    )
    sliced_df = (
        rows.withColumn("_home", boundaries.home_slice())
        .withColumn(_SLICE_COLUMN, F.explode(target_slices))
        .repartitionById(boundaries.slices, _SLICE_COLUMN)
    )
    return (
        apply_window(sliced_df, [*keys, _SLICE_COLUMN])
        .filter(F.col(_SLICE_COLUMN) == home_slice)
        .select(*output_cols)
    )


def with_rolling_stddev(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    frame_rows: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Add rolling sample standard deviations. `measures` maps output names to source columns.

    Columns whose finite values are all small integers, such as index values, use exact running
    totals. Other columns use `stddev_samp`, since floating-point totals would retain rounding error
    from values that have left the frame.
    """
    # Up to this limit, a bigint holds both the sum of 2**32 squares and the square of a frame's sum.
    max_abs_value = 2**31 // max(frame_rows, 2**16)

    def to_small_integer(measure: str) -> Column:
        return F.when(F.abs(measure) <= max_abs_value, F.col(measure).cast("bigint"))

    def count_lossy_casts(measure: str) -> Column:
        return F.count_if(
            is_finite(measure) & ~F.col(measure).eqNullSafe(to_small_integer(measure))
        )

    row_count, *lossy_counts = rows.agg(
        F.count("*"), *map(count_lossy_casts, measures.values())
    ).first()
    aggregates, totals, stddevs = {}, {}, {}
    for (name, measure), lossy_count in zip(measures.items(), lossy_counts):
        if lossy_count:
            aggregates[name] = F.stddev_samp(measure)
            continue
        value = to_small_integer(measure)
        measure_totals = {
            f"_{name}_count": F.count(measure),
            f"_{name}_finite": F.count(value),
            f"_{name}_total": F.sum(value),
            f"_{name}_squares": F.sum(value * value),
        }
        totals |= measure_totals
        stddevs[name] = _stddev_from_sums(*map(F.col, measure_totals))
    rolling_df = with_rolling_aggregates(
        rows, keys, order, frame_rows, aggregates, totals, row_count
    )
    return rolling_df.withColumns(stddevs).select(*rows.columns, *measures)


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    guide: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group. `value` must not be null.

    Slice boundaries are sampled from `guide`, which defaults to `rows`. Any table that has a similar
    key distribution and is cheaper to read works. Passing its `row_count` saves a Spark job.
    """

    def cumulative_sum(partition_cols: Sequence[str]) -> Column:
        return F.sum(value).over(
            _ordered_window(partition_cols, order).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )

    guide = rows if guide is None else guide
    skew_profile = _profile_skew(
        guide, keys, guide.count() if row_count is None else row_count
    )
    if skew_profile is None:
        return rows.withColumn(name, cumulative_sum(keys))

    boundaries = _find_slice_boundaries(guide, skew_profile, [*keys, *order])
    slice_keys = [*keys, _SLICE_COLUMN]
    sliced_df = rows.withColumn(_SLICE_COLUMN, boundaries.home_slice())
    preceding_slices = _ordered_window(keys, [_SLICE_COLUMN]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a group that spans a boundary needs an offset, so there is at most one row per boundary.
    offsets_df = (
        sliced_df.filter(skew_profile.is_hot)
        .groupBy(*slice_keys)
        .agg(F.sum(value).alias("_piece"))
        .select(*slice_keys, F.sum("_piece").over(preceding_slices).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    local_sums_df = sliced_df.repartitionById(
        boundaries.slices, _SLICE_COLUMN
    ).withColumn("_within", cumulative_sum(slice_keys))
    total = F.col("_within") + F.coalesce("_carried", F.lit(0))
    return join_null_safe(
        local_sums_df,
        broadcast_if_small(offsets_df, boundaries.count),
        slice_keys,
        "left",
    ).select(*rows.columns, total.alias(name))


def rank_descending(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    tiebreak: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Number the rows of each group from 1 by `measure` descending, with NaN first and nulls last.

    Ties are broken by `tiebreak` ascending. Without keys, the whole table is one group.
    """
    value = round_for_ranking(measure)
    sort_cols = {
        "_is_number": ~F.isnan(value),
        "_negated": F.nanvl(-value, F.lit(-math.inf)),
    }
    materialized_df, count = materialize_and_count(rows.withColumns(sort_cols))
    ranked_df = with_running_total(
        materialized_df, keys, [*sort_cols, *tiebreak], F.lit(1), name, row_count=count
    )
    return ranked_df.select(*rows.columns, F.col(name).cast("int"))


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the groups known to fit in one task, repartitioned by key, and the remaining rows.

    Group sizes are not computed for a table smaller than two slices, so all of its rows end up in
    the second DataFrame. `rows` must be deterministic across evaluations.
    """
    skew_profile = _profile_skew(rows, keys, rows.count())
    if skew_profile is None:
        return rows.limit(0), rows
    regular_df = rows.filter(~skew_profile.is_hot).repartition(
        skew_profile.plain_slices, *keys
    )
    return regular_df, rows.filter(skew_profile.is_hot)


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*ascending(order))


def _stddev_from_sums(
    count: Column, finite: Column, total: Column, sum_of_squares: Column
) -> Column:
    """Compute `stddev_samp` from sums: null for fewer than two values, else NaN if any is non-finite."""
    variance = (count * sum_of_squares - total * total) / (count * (count - 1))
    return F.when(
        count >= 2, F.when(finite == count, F.sqrt(variance)).otherwise(math.nan)
    )


def _profile_skew(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> _SkewProfile | None:
    """Find the hot groups and slice counts, or return None if the table needs no slicing.

    There are at most `1 / HOT_GROUP_FRACTION` hot groups per slice.
    """
    spark = rows.sparkSession
    if row_count < 2 * MIN_SLICE_ROWS.get(spark):
        return None
    rows_per_partition = math.ceil(
        row_count / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    slice_rows = max(
        min(rows_per_partition, MAX_SLICE_ROWS.get(spark)), MIN_SLICE_ROWS.get(spark)
    )

    group_hash = F.xxhash64(F.lit(0), *keys)
    group_sizes = rows.groupBy(group_hash.alias("group")).count()
    hot_group_sizes = dict(
        group_sizes.filter(F.col("count") > HOT_GROUP_FRACTION * slice_rows).collect()
    )
    hot_rows = sum(hot_group_sizes.values())
    return _SkewProfile(
        group=group_hash,
        is_hot=group_hash.isin(list(hot_group_sizes)),
        hot_rows=hot_rows,
        hot_slices=max(math.ceil(hot_rows / slice_rows), 1),
        plain_slices=max(math.ceil((row_count - hot_rows) / slice_rows), 1),
    )


def _find_slice_boundaries(
    rows: DataFrame, census: _SkewProfile, order: Sequence[str], overlap: int = 0
) -> _SliceBoundaries:
    """Compute slice boundaries from a sample of the hot groups.

    The sample is sorted on the executors, and only the boundaries are collected to the driver.
    """
    samples_per_slice = SAMPLES_PER_SLICE + 16 * overlap
    fraction = min(1.0, census.hot_slices * samples_per_slice / max(census.hot_rows, 1))
    sample = rows.filter(census.is_hot).select(*order).sample(fraction, seed=0)
    sampled_keys = materialize(sample.groupBy(sort_key(order).alias("key")).count())
    key_count, max_tie_size = sampled_keys.agg(F.count("*"), F.max("count")).first()

    # Sampled keys are distinct and come from real rows, so `overlap` keys span at least as many rows.
    step = max(math.ceil((key_count + 1) / census.hot_slices), overlap + 1)
    num_partitions = key_count // max(PROBES_PER_TASK, 16 * step) + 1
    sorted_keys = sampled_keys.repartitionByRange(
        num_partitions, "key"
    ).sortWithinPartitions("key")
    # The low 33 bits of these IDs are the row index within the partition.
    indexed_keys = sorted_keys.withColumn("id", F.monotonically_increasing_id())
    position = F.col("id") % (1 << 33) % step

    def key_at(target_position: int) -> Column:
        return F.max(
            F.when(
                position == target_position, F.to_json("key", _LOSSLESS_JSON_OPTIONS)
            )
        )

    boundaries = (
        indexed_keys.groupBy((F.col("id") - position).alias("run"))
        .agg(
            key_at(step - 1).alias("start"), key_at(step - 1 - overlap).alias("lead_in")
        )
        .filter(F.isnotnull("start"))
        .collect()
    )
    key_type = sampled_keys.schema["key"].dataType.toNullable()

    def to_array_literal(name: str) -> Column:
        keys_json = ",".join(boundary[name] for boundary in sorted(boundaries))
        return F.from_json(
            F.lit(f"[{keys_json}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
        )

    return _SliceBoundaries(
        census=census,
        count=len(boundaries),
        key=sort_key(order).cast(key_type),
        starts=to_array_literal("start"),
        lead_ins=to_array_literal("lead_in"),
        has_oversized_tie=(max_tie_size or 0) > samples_per_slice,
    )
