"""Per-group linear regression with the Huber loss, which grows only linearly for outliers.

All groups are fitted together, and their coefficients stay in a DataFrame. Each iteration is one
aggregation over the points that evaluates a few candidate fits per group and keeps the best.

The candidates are Newton steps with different damping factors. Outliers add no curvature to the
loss, so an undamped Newton step overshoots, or is undefined, when there are few inliers. Giving
outliers their full iteratively reweighted least squares (IRLS) weight converges slowly but never
increases the loss. Trying both and some steps in between combines Newton's speed with the
stability of IRLS.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.errors import NotConvergedError
from plumeline.functions.numbers import varies
from plumeline.operators.relational import broadcast_if_small, union_all
from plumeline.scratch import materialize, materialize_and_count

DAMPING_FACTORS = (1.0, 0.2, 0.04, 0.005, 1e-7)
TOLERANCE = 1e-11
MAX_ITERATIONS = 200

_TRIAL_COLUMNS = ("damping", "centre", "level", "slope", "loss_before")


def fit_huber_regression(
    df: DataFrame, keys: Sequence[str], x: Column, y: Column, delta: float
) -> DataFrame:
    """Return `n_rows`, `intercept`, `slope` and the minimized `mean_loss` for each group.

    Groups with constant `x` are omitted. The loss of a residual `r` is `r * r / 2` up to `delta`
    and `delta * (|r| - delta / 2)` beyond it. Keys must not be null, and `x` and `y` must be finite.
    """
    points = materialize(
        df.groupBy(*keys, x.cast("double").alias("x"), y.alias("y")).agg(
            F.count("*").alias("n")
        )
    )
    terms = _loss_and_derivative_terms(delta)
    is_converged = _has_converged()
    next_candidates = F.inline(F.array(*map(_candidate_fit, DAMPING_FACTORS)))

    candidates, candidate_count = materialize_and_count(_initialize_fits(points, keys))
    converged_fits = []
    for _ in range(MAX_ITERATIONS):
        best_fits, unconverged_count = materialize_and_count(
            points.join(broadcast_if_small(candidates, candidate_count), list(keys))
            .groupBy(*keys, *_TRIAL_COLUMNS)
            .agg(*(F.sum(value).alias(name) for name, value in terms.items()))
            .groupBy(*keys)
            .agg(F.min(F.struct(*terms, *_TRIAL_COLUMNS)).alias("least_loss"))
            .select(*keys, "least_loss.*")
            .withColumn("goes_on", ~is_converged),
            only="goes_on",
        )
        converged_fits.append(best_fits.filter(~F.col("goes_on")))
        if not unconverged_count:
            return union_all(converged_fits).select(
                *keys,
                "n_rows",
                (F.col("level") - F.col("slope") * F.col("centre")).alias("intercept"),
                "slope",
                (F.col("loss") / F.col("n_rows")).alias("mean_loss"),
            )
        candidate_count = unconverged_count * len(DAMPING_FACTORS)
        candidates = best_fits.filter("goes_on").select(
            *keys, "centre", F.col("loss").alias("loss_before"), next_candidates
        )
    raise NotConvergedError(f"the Huber fit did not settle in {MAX_ITERATIONS} passes")


def _initialize_fits(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the initial fits. For accuracy, a fit stores its `level` at the `centre` (mean) of x."""
    n = F.col("n")
    return (
        points.groupBy(*keys)
        .agg(
            (F.sum(n * F.col("x")) / F.sum(n)).alias("centre"),
            (F.sum(n * F.col("y")) / F.sum(n)).alias("level"),
            varies("x").alias("has_slope"),
        )
        .filter("has_slope")
        .select(
            *keys,
            "centre",
            F.lit(float("inf")).alias("loss_before"),
            F.lit(0.0).alias("damping"),
            "level",
            F.lit(0.0).alias("slope"),
        )
    )


def _loss_and_derivative_terms(delta: float) -> dict[str, Column]:
    """Return per-point loss, gradient and Hessian terms. Loss comes first, as fits sort by it."""
    n = F.col("n")
    centered_x = F.col("x") - F.col("centre")
    residual = F.col("y") - F.col("level") - F.col("slope") * centered_x
    is_inlier = F.abs(residual) <= delta
    clipped_residual = F.greatest(F.lit(-delta), F.least(F.lit(delta), residual))
    powers = (F.lit(1.0), centered_x, centered_x * centered_x)
    inlier_weight = F.when(is_inlier, n).otherwise(0)
    outlier_weight = F.when(is_inlier, 0.0).otherwise(
        n * F.try_divide(clipped_residual, residual)
    )
    return {
        "loss": n * clipped_residual * (residual - clipped_residual / 2),
        "n_rows": n,
        **{f"pull{k}": n * clipped_residual * powers[k] for k in range(2)},
        **{f"near{k}": inlier_weight * powers[k] for k in range(3)},
        **{f"far{k}": outlier_weight * powers[k] for k in range(3)},
    }


def _newton_step(damping: float) -> tuple[Column, Column]:
    """Return the damped Newton step for the level and the slope."""
    h0, h1, h2 = (F.col(f"near{k}") + damping * F.col(f"far{k}") for k in range(3))
    g0, g1 = F.col("pull0"), F.col("pull1")
    determinant = h0 * h2 - h1 * h1
    return (
        F.coalesce(F.try_divide(g0 * h2 - g1 * h1, determinant), F.lit(0.0)),
        F.coalesce(F.try_divide(g1 * h0 - g0 * h1, determinant), F.lit(0.0)),
    )


def _candidate_fit(damping: float) -> Column:
    level_step, slope_step = _newton_step(damping)
    return F.struct(
        F.lit(damping).alias("damping"),
        (F.col("level") + level_step).alias("level"),
        (F.col("slope") + slope_step).alias("slope"),
    )


def _has_converged() -> Column:
    """Check whether the loss has stopped decreasing or the predicted decrease is negligible."""
    predicted_decreases = [
        level_step * F.col("pull0") + slope_step * F.col("pull1")
        for level_step, slope_step in map(
            _newton_step, (DAMPING_FACTORS[0], DAMPING_FACTORS[-1])
        )
    ]
    threshold = TOLERANCE * (F.col("loss") + TOLERANCE * F.col("n_rows"))
    return (F.col("loss") >= F.col("loss_before")) | (
        F.greatest(*predicted_decreases) <= threshold
    )
