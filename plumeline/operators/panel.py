"""Period fixed effects in an unbalanced panel: value = unit effect + period effect.

Given the period effects, a unit's effect is its mean residual. Substituting that leaves one
equation per period, regardless of the number of units, and the conjugate gradient method solves
the system. Its matrix measures how much each pair of periods overlaps in units. With few periods,
the executors compute it in one pass. Otherwise it is never built, and each matrix-vector product
is a pass over the cells.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.errors import NotConvergedError
from plumeline.operators.relational import broadcast_if_small, create_local_df
from plumeline.settings import MAX_MATRIX_PERIODS

TOLERANCE = 1e-13

_EFFECTS_SCHEMA = "period int, units bigint, raw_mean double, effect double"


def fit_period_effects(cells: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Return the number of `units`, their `raw_mean` and the least-squares `effect` per `period`.

    `cells` has one finite `value` per unit and `period` (a month or year number) and is scanned
    several times. Effects are identified only up to a constant within each group of periods
    connected by shared units. The constant is chosen so that the group's effects and raw means
    have the same sum when weighted by unit count.
    """
    spark = cells.sparkSession
    period_stats = _collect_period_stats(cells, unit)
    if not period_stats:
        return create_local_df(spark, [], _EFFECTS_SCHEMA)
    periods, unit_counts, raw_means, demeaned_sums = map(np.array, zip(*period_stats))

    if len(periods) <= MAX_MATRIX_PERIODS.get(spark):
        matvec = (
            np.diag(unit_counts) - _compute_overlap_matrix(cells, unit, periods)
        ).dot
    else:
        matvec = partial(_multiply_over_cells, cells, unit, periods)
    effects = _solve_conjugate_gradient(matvec, demeaned_sums, raw_means, unit_counts)
    rows = [(*row[:3], effect) for row, effect in zip(period_stats, effects.tolist())]
    return create_local_df(spark, rows, _EFFECTS_SCHEMA)


def _collect_period_stats(cells: DataFrame, unit: Sequence[str]) -> list[tuple]:
    """Collect each period with its count, its mean and the sum of its values demeaned by unit."""
    demeaned = F.col("value") - F.avg("value").over(Window.partitionBy(*unit))
    by_period = cells.withColumn("departure", demeaned).groupBy("period")
    return sorted(
        by_period.agg(F.count("*"), F.avg("value"), F.sum("departure")).collect()
    )


def _multiply_over_cells(
    cells: DataFrame, unit: Sequence[str], periods: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    effects_df = create_local_df(
        cells.sparkSession, [*zip(periods, effects)], "period int, value double"
    )
    cell_effects_df = cells.drop("value").join(
        broadcast_if_small(effects_df, len(periods)), "period"
    )
    return np.array([row[-1] for row in _collect_period_stats(cell_effects_df, unit)])


def _compute_overlap_matrix(
    cells: DataFrame, unit: Sequence[str], periods: np.ndarray
) -> np.ndarray:
    """For each pair of periods, sum 1 / (the unit's period count) over the units present in both."""
    entries = (
        cells.groupBy(*unit)
        .agg(F.collect_list("period").alias("periods"))
        .select("periods")
        .mapInArrow(partial(_sum_overlaps, periods), "position bigint, overlap double")
        .groupBy("position")
        .agg(F.sum("overlap").alias("overlap"))
        .toArrow()
    )
    matrix = np.zeros((len(periods), len(periods)))
    matrix.flat[entries["position"].to_numpy()] = entries["overlap"].to_numpy()
    return matrix


def _sum_overlaps(
    periods: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrix = np.zeros((len(periods), len(periods)))
    for unit_periods in (batch["periods"] for batch in batches):
        incidence = np.zeros((len(unit_periods), len(periods)))
        incidence[
            unit_periods.value_parent_indices(),
            np.searchsorted(periods, unit_periods.flatten()),
        ] = 1
        matrix += incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
    positions = np.flatnonzero(matrix)
    yield pa.record_batch({"position": positions, "overlap": matrix.flat[positions]})


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    x0: np.ndarray,
    unit_counts: np.ndarray,
) -> np.ndarray:
    """Solve the linear system by conjugate gradient, preconditioned by `unit_counts`.

    Each step preserves the weighted sum of every connected group of periods.
    """
    solution, residual = x0, rhs - matvec(x0)
    direction = residual / unit_counts
    error = residual @ (residual / unit_counts)
    threshold = TOLERANCE**2 * (x0 @ (unit_counts * x0) + rhs @ (rhs / unit_counts))
    for _ in range(100 + 10 * len(x0)):
        if error <= threshold:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / unit_counts), error
        direction = residual / unit_counts + error / previous_error * direction
    raise NotConvergedError("the period effects did not settle")
