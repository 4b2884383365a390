"""K-means from an initial assignment. Each iteration is one aggregation with a row per cluster.

MLlib's estimator samples its initial centroids from each partition, so its clusters depend on how
the input is partitioned. These depend only on the points, and are never worse than the initial
assignment.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.errors import NotConvergedError
from plumeline.functions.numbers import row_sum

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids over the feature columns `axes`. A centroid's index is its cluster ID."""

    axes: Sequence[str]
    points: Sequence[Sequence[float]]

    def squared_distance(self, cluster: Column | int) -> Column:
        centroid = self._literal()[cluster]
        return row_sum(
            (F.col(axis) - centroid[i]) ** 2 for i, axis in enumerate(self.axes)
        )

    def squared_distances(self) -> Column:
        return F.array(*map(self.squared_distance, range(len(self.points))))

    def nearest(self) -> Column:
        distances = self.squared_distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _literal(self) -> Column:
        """Return the centroids as one array literal, so iterations reuse the same compiled code."""
        return F.from_json(F.lit(json.dumps(self.points)), "array<array<double>>")


def refine_clusters(
    points: DataFrame,
    axes: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float,
) -> tuple[Column, Centroids]:
    """Run k-means and return each point's cluster assignment and the centroids.

    At most a fraction `tolerance` of the points end up closer to another centroid than to their
    own. All `k` clusters are non-empty if there are that many distinct points. `points` is scanned
    once per iteration.
    """
    assignment = initial_assignment
    means, _ = _regroup(points, axes, assignment, assignment)
    for _ in range(MAX_ITERATIONS):
        centroids = _reseed_empty_clusters(
            points, Centroids(axes, list(means.values())), k
        )
        next_assignment = centroids.nearest()
        next_means, reassigned_fraction = _regroup(
            points, axes, assignment, next_assignment
        )
        no_empty_clusters = (
            list(means) == list(next_means) == list(range(len(centroids.points)))
        )
        if no_empty_clusters and reassigned_fraction <= tolerance:
            return assignment, centroids
        assignment, means = next_assignment, next_means
    raise NotConvergedError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _regroup(
    points: DataFrame,
    axes: Sequence[str],
    old_assignment: Column,
    new_assignment: Column,
) -> tuple[dict[int, list[float]], float]:
    """Return the new cluster means, ordered by cluster ID, and the fraction of points reassigned."""
    stats = (
        points.groupBy(new_assignment.alias("cluster"))
        .agg(
            F.array(*(F.round(F.avg(axis), 12) for axis in axes)).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(new_assignment != old_assignment).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in stats) / sum(
        row.size for row in stats
    )
    return {row.cluster: row.mean for row in sorted(stats)}, reassigned_fraction


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids.points) < k:
        min_squared_distance = F.array_min(centroids.squared_distances())
        squared_distance, *point = points.agg(
            F.max(F.struct(min_squared_distance, *centroids.axes))
        ).first()[0]
        if squared_distance < 1e-20:
            break
        centroids = Centroids(centroids.axes, [*centroids.points, point])
    return centroids
