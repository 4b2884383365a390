"""Single-linkage clustering with a distance threshold, using a grid to avoid comparing all pairs.

Space is divided into cubes whose diagonal is the threshold, `reach`, so points in the same cube are
neighbours without any comparison, and only nearby cubes remain to be linked. Two cubes are compared
using a few sample points (witnesses) from each. The pair is resolved if two of those points are
within `reach`, or if the samples cover all of the points. Unresolved pairs are halved along each
axis and compared again until none remain, so the result is exact however dense the points are.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.numbers import row_sum
from plumeline.operators.components import node_id, with_components
from plumeline.operators.relational import join_summary, top_n_per_group, union_all
from plumeline.scratch import materialize

WITNESSES = 16

# Maps each coordinate column to the cube index column for that axis.
_CUBE_INDEX_BY_AXIS = {"x": "_x_cube", "y": "_y_cube", "z": "_z_cube"}
_CUBE_INDEX_COLUMNS = tuple(_CUBE_INDEX_BY_AXIS.values())


def with_clusters(points: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """Add a `component` ID shared by points connected through hops of at most `reach`.

    `points` has the coordinates `x`, `y` and `z`. Only points with equal, non-null keys connect.
    """
    if reach <= 0:
        raise ValueError(f"the reach must be positive, got {reach}")
    cube_size = reach / math.sqrt(3) * (1 - 1e-9)
    indexed_points = materialize(
        points.withColumns(_cube_index(cube_size)).withColumn(
            "node", node_id([*keys, *_CUBE_INDEX_COLUMNS])
        )
    )
    positions = indexed_points.select(*keys, "node", *_CUBE_INDEX_BY_AXIS).distinct()
    edges = union_all(list(_find_edges_by_level(positions, keys, cube_size, reach)))
    return with_components(indexed_points, edges).select(*points.columns, "component")


def _find_edges_by_level(
    positions: DataFrame, keys: Sequence[str], cube_size: float, reach: float
) -> Iterator[DataFrame]:
    """Yield the edges between nodes (the top-level cubes) found at each subdivision level."""
    endpoints = [
        F.col("a.cube.node").alias("node"),
        F.col("b.cube.node").alias("other"),
    ]
    within_reach = F.exists(
        "a.points",
        lambda p: F.exists(
            "b.points",
            lambda q: _squares(p[axis] - q[axis] for axis in _CUBE_INDEX_BY_AXIS)
            <= reach**2,
        ),
    )
    may_be_truncated = F.greatest(F.size("a.points"), F.size("b.points")) == WITNESSES

    pairs = _find_candidate_cube_pairs(
        _group_into_cubes(positions, keys, cube_size), keys
    )
    while True:
        compared_pairs = materialize(
            pairs.filter(_min_squared_distance(cube_size) <= reach**2).select(
                *endpoints,
                F.col("a.cube").alias("a_parent"),
                F.col("b.cube").alias("b_parent"),
                within_reach.alias("linked"),
                may_be_truncated.alias("has_more"),
            )
        )
        edges = compared_pairs.filter("linked").select("node", "other")
        yield edges

        unresolved_pairs = compared_pairs.filter(~F.col("linked") & F.col("has_more"))
        if unresolved_pairs.isEmpty():
            return
        unresolved_pairs = unresolved_pairs.join(edges, ["node", "other"], "left_anti")
        unresolved_nodes = unresolved_pairs.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        cube_size /= 2
        child_cubes = _group_into_cubes(
            join_summary(positions, unresolved_nodes, ["node"], "left_semi"),
            keys,
            cube_size,
        )
        pairs = _expand_to_child_pairs(unresolved_pairs, child_cubes)


def _group_into_cubes(
    positions: DataFrame, keys: Sequence[str], cube_size: float
) -> DataFrame:
    """Return each non-empty `cube` of side `cube_size`, with up to `WITNESSES` of its `points`."""
    cube_keys = [*keys, "node", *_CUBE_INDEX_COLUMNS]
    hash_order = [F.xxhash64(*_CUBE_INDEX_BY_AXIS)]
    return (
        top_n_per_group(
            positions.withColumns(_cube_index(cube_size)),
            cube_keys,
            hash_order,
            WITNESSES,
        )
        .groupBy(*cube_keys)
        .agg(F.collect_list(F.struct(*_CUBE_INDEX_BY_AXIS)).alias("points"))
        .select(*keys, F.struct("node", *_CUBE_INDEX_COLUMNS).alias("cube"), "points")
    )


def _find_candidate_cube_pairs(cubes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join on 4 x 4 x 4 blocks to get pairs `a`, `b` that include all cubes at most two apart."""
    cube_struct = F.struct("cube", "points")
    left = cubes.select(
        *keys,
        cube_struct.alias("a"),
        *(F.shiftright(f"cube.{n}", 2).alias(n) for n in _CUBE_INDEX_COLUMNS),
    )
    right = cubes.select(*keys, cube_struct.alias("b"))
    for name in _CUBE_INDEX_COLUMNS:
        blocks = [
            F.shiftright(F.col(f"b.cube.{name}") + offset, 2) for offset in (-2, 2)
        ]
        right = right.withColumn(name, F.explode(F.array(*blocks)))
    return left.join(right, [*keys, *_CUBE_INDEX_COLUMNS]).filter(
        F.col("a.cube.node") < F.col("b.cube.node")
    )


def _expand_to_child_pairs(parents: DataFrame, child_cubes: DataFrame) -> DataFrame:
    parent_key = F.struct(
        "cube.node",
        *(F.shiftright(f"cube.{n}", 1).alias(n) for n in _CUBE_INDEX_COLUMNS),
    )
    pairs = parents.select("a_parent", "b_parent")
    for side in "ab":
        children = child_cubes.select(
            parent_key.alias(f"{side}_parent"), F.struct("cube", "points").alias(side)
        )
        pairs = pairs.join(children, f"{side}_parent")
    return pairs


def _cube_index(cube_size: float) -> dict[str, Column]:
    return {
        index: F.floor(F.col(axis) / cube_size)
        for axis, index in _CUBE_INDEX_BY_AXIS.items()
    }


def _min_squared_distance(cube_size: float) -> Column:
    """Return the minimum squared distance between the cubes `a` and `b`."""
    gaps = (
        F.abs(F.col(f"a.cube.{n}") - F.col(f"b.cube.{n}")) - 1
        for n in _CUBE_INDEX_COLUMNS
    )
    return _squares(F.greatest(gap, F.lit(0)) * cube_size for gap in gaps)


def _squares(lengths: Iterator[Column]) -> Column:
    return row_sum(length * length for length in lengths)
