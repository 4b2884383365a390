"""Models that predict the live AQI and the dominant pollutant from weather features."""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.ordered import with_running_total
from plumeline.operators.regression import (
    INTERCEPT,
    LinearModel,
    fit_least_squares,
    filter_finite_rows,
)
from plumeline.operators.relational import create_local_df
from plumeline.schemas import OBSERVATION_SCHEMA, WEATHER_COLUMNS
from plumeline.scratch import materialize
from plumeline.sources.stores import Store

# The live service's codes for PM10 and PM2.5.
COARSE_DUST = "p1"
FINE_PARTICLES = "p2"

logger = logging.getLogger(__name__)


def aqi_on_weather(observations: DataFrame) -> DataFrame:
    """Regress AQI on weather and return one row per coefficient, with the overall fit metrics."""
    fit = fit_least_squares(observations, WEATHER_COLUMNS, "aqi")
    terms = (
        fit.model.terms() if fit.model else dict.fromkeys((INTERCEPT, *WEATHER_COLUMNS))
    )
    return create_local_df(
        observations.sparkSession,
        [
            (term, coefficient, fit.n_rows, fit.rmse, fit.r2)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, n_rows bigint, rmse double, r2 double",
    )


def particle_readings(observations: DataFrame) -> DataFrame:
    """Keep observations where PM10 or PM2.5 is dominant and all four weather values are finite."""
    pm_readings = observations.filter(
        F.col("pollutant").isin(COARSE_DUST, FINE_PARTICLES)
    )
    return filter_finite_rows(pm_readings, WEATHER_COLUMNS)


def fit_dust_classifier(readings: DataFrame) -> LinearModel:
    """Fit a logistic regression for the log odds that PM10 is dominant, given the weather.

    Readings with the same features and label are aggregated into one weighted example, so each
    optimiser iteration scans only the distinct combinations rather than every reading.
    """
    training_data = materialize(
        readings.groupBy(
            *WEATHER_COLUMNS, _is_dust().cast("double").alias("label")
        ).count()
    )
    labels = {row.label for row in training_data.select("label").distinct().collect()}
    if not labels:
        return LinearModel(0.0, {})
    if len(labels) == 1:
        return LinearModel(math.inf if labels == {1} else -math.inf, {})
    assembler = VectorAssembler(inputCols=list(WEATHER_COLUMNS), outputCol="features")
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(
        assembler.transform(training_data)
    )
    return LinearModel(
        model.intercept, dict(zip(WEATHER_COLUMNS, model.coefficients.tolist()))
    )


def score_dust(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Score each reading with the probability that PM10 is dominant and the predicted pollutant."""
    prediction = F.when(F.col("p1_probability") >= 0.5, COARSE_DUST).otherwise(
        FINE_PARTICLES
    )
    return readings.select(
        "observation_id",
        "pollutant",
        (1 / (1 + F.exp(-model.predict()))).alias("p1_probability"),
    ).withColumn("predicted", prediction)


def evaluate_classifier(scores: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC. The AUC is null unless both classes are present."""
    num_rows, num_positives, accuracy = scores.agg(
        F.count("*"),
        F.count_if(_is_dust()),
        F.avg((F.col("predicted") == F.col("pollutant")).cast("int")),
    ).first()
    roc_auc = (
        _count_concordant_pairs(scores) / (num_positives * (num_rows - num_positives))
        if 0 < num_positives < num_rows
        else None
    )
    return create_local_df(
        scores.sparkSession,
        [(num_rows, num_positives, accuracy, roc_auc)],
        "scored_rows bigint, p1_rows bigint, accuracy double, roc_auc double",
    )


def classify_pollutant(
    spark: SparkSession, source: str, output: str, start: datetime
) -> DataFrame:
    """Train on observations before `start`, then score those from `start` on with the saved model.

    Writes `model`, `scores` and `quality` under `output`, and returns the scores.
    """
    readings = particle_readings(Store.at(source).read_input(spark, OBSERVATION_SCHEMA))
    store = Store.at(output)
    fit_dust_classifier(readings.filter(F.col("observed_at") < start)).save(
        spark, store.child("model")
    )
    saved_model = LinearModel.load(spark, store.child("model"))
    holdout = readings.filter(F.col("observed_at") >= start)
    scores = store.child("scores").replace(score_dust(holdout, saved_model))
    metrics = store.child("quality").replace(evaluate_classifier(scores))
    logger.info("quality of the scores: %s", metrics.first().asDict())
    return scores


def _count_concordant_pairs(scores: DataFrame) -> float:
    """Count (PM10, non-PM10) pairs where the PM10 reading scores higher. Ties count as 0.5."""
    counts = scores.groupBy("p1_probability").agg(
        F.count_if(_is_dust()).alias("dusty"), F.count_if(~_is_dust()).alias("others")
    )
    cumulative = with_running_total(
        materialize(counts), [], ["p1_probability"], F.col("others"), "so_far"
    )
    return cumulative.agg(
        F.sum(F.col("dusty") * (F.col("so_far") - F.col("others") / 2))
    ).first()[0]


def _is_dust() -> Column:
    return F.col("pollutant") == COARSE_DUST
