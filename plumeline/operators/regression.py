"""Linear models: feature assembly, single-pass least squares and coefficient persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.columns import all_of
from plumeline.functions.numbers import is_finite, row_sum, varies
from plumeline.operators.relational import create_local_df
from plumeline.sources.stores import Store

INTERCEPT = "intercept"

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of feature columns, with `weights` keyed by column name."""

    intercept: float
    weights: Mapping[str, float]

    def __add__(self, other: "LinearModel") -> "LinearModel":
        names = {**self.weights, **other.weights}
        sums = {
            name: self.weights.get(name, 0) + other.weights.get(name, 0)
            for name in names
        }
        return LinearModel(self.intercept + other.intercept, sums)

    def terms(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.weights}

    def predict(self) -> Column:
        products = (F.col(name) * self.weights[name] for name in sorted(self.weights))
        return row_sum([F.lit(self.intercept), *products])

    def save(self, spark: SparkSession, store: Store) -> None:
        """Save the coefficients to nine significant digits, dropping noise from summation order."""
        terms = [(term, float(f"{value:.9g}")) for term, value in self.terms().items()]
        store.replace(create_local_df(spark, terms, _COEFFICIENTS_SCHEMA).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, store: Store) -> "LinearModel":
        terms = dict(store.read(spark, _COEFFICIENTS_SCHEMA).collect())
        return cls(terms.pop(INTERCEPT), terms)


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fitted model and its metrics.

    `model`, `rmse` and `r2` are None if there are no rows. `r2` is also None for a constant label.
    """

    n_rows: int
    model: LinearModel | None = None
    rmse: float | None = None
    r2: float | None = None


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that have a finite value in all of `columns`."""
    return df.filter(all_of(is_finite(F.col(name).cast("double")) for name in columns))


def assemble_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a `features` array and a `label`, dropping rows where any value is null or non-finite.

    `pyspark.ml.functions.array_to_vector` converts the array to the vector MLlib estimators expect.
    """
    return filter_finite_rows(df, [*feature_cols, label_col]).select(
        *passthrough_cols,
        F.array(*(F.col(name).cast("double") for name in feature_cols)).alias(
            "features"
        ),
        F.col(label_col).cast("double").alias("label"),
    )


def fit_least_squares(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalties: Mapping[str, float] | None = None,
) -> LeastSquaresFit:
    """Fit least squares with an intercept on the rows whose features and label are finite.

    One aggregation computes the means and covariances, which determine both the fit and its error.
    A constant feature gets weight 0, and collinear features share their weight.

    `penalties` enables ridge regression: each penalty is multiplied by its feature's squared weight
    and added to the sum of squared errors. The `INTERCEPT` penalty applies to the prediction at the
    feature means.
    """
    penalties = penalties or {}
    columns = [*feature_cols, label_col]
    upper_indices = np.triu_indices(len(columns))
    moments = (
        filter_finite_rows(df, columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*map(varies, columns)).alias("varying"),
            F.array(
                *(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))
            ).alias("products"),
        )
        .first()
    )
    if not moments.n_rows:
        return LeastSquaresFit(n_rows=0)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.products
    covariance *= np.outer(moments.varying, moments.varying)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    total_variance = covariance[-1, -1]

    scale = np.sqrt(np.where(moments.varying[:-1], cov_xx.diagonal(), 1.0))
    ridge = (
        np.diag([penalties.get(name, 0.0) for name in feature_cols]) / moments.n_rows
    )
    correlation = (cov_xx + ridge) / np.outer(scale, scale)
    weights = np.linalg.lstsq(correlation, cov_xy / scale, rcond=1e-12)[0] / scale
    mean_prediction = moments.means[-1] / (
        1 + penalties.get(INTERCEPT, 0.0) / moments.n_rows
    )

    explained_variance = weights @ cov_xy + weights @ ridge @ weights
    mse = (
        total_variance - explained_variance + (moments.means[-1] - mean_prediction) ** 2
    )
    if mse < 1e-12 * total_variance:
        mse = 0.0
    intercept = mean_prediction - weights @ moments.means[:-1]
    return LeastSquaresFit(
        n_rows=moments.n_rows,
        model=LinearModel(float(intercept), dict(zip(feature_cols, weights.tolist()))),
        rmse=float(np.sqrt(mse)),
        r2=float(1 - mse / total_variance) if total_variance else None,
    )
