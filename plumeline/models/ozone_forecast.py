"""Next-day ozone AQI forecasts for each site.

A single linear model across all sites predicts the day-over-day change. Ozone is seasonal and
reverts to the site's recent mean, so the features are a trailing mean, today's deviation from it
and the time of year. They use a one-month lookback and no lookahead, so forecasting scans little
data and later rows never change a forecast.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.numbers import finite
from plumeline.operators.regression import INTERCEPT, LinearModel, fit_least_squares
from plumeline.operators.series import daily_maximum
from plumeline.schemas import SITE_KEY, SITE_DAY_KEY
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store

FEATURE_COLUMNS = ("excess", "recent_mean", "season_sin", "season_cos")

# Number of preceding days included in the trailing mean, in addition to the current day.
LOOK_BACK_DAYS = 29

# Prior model: today's deviation from the trailing mean decays by 25% by the next day.
PRIOR = LinearModel(0.0, {"excess": -0.25})

# Ridge penalties shrink the fit towards the prior: one year of pseudo-observations, scaled by each
# feature's typical variance. Separating level from seasonality takes a full year, so a shorter
# history stays close to the prior, while a long one outweighs it.
PENALTIES = {
    "excess": 365 * 10.0**2,
    "recent_mean": 365 * 15.0**2,
    "season_sin": 365 * 0.5,
    "season_cos": 365 * 0.5,
    INTERCEPT: 365.0,
}

logger = logging.getLogger(__name__)


def build_ozone_features(daily: DataFrame) -> DataFrame:
    """Return each site-day's ozone AQI and features, plus the next day's AQI if available."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    angle = F.col("day") * (2 * math.pi / 365.25)
    return (
        daily_maximum(daily, SITE_KEY, finite("o3_aqi"), "o3_aqi")
        .withColumn("day", F.unix_date("date_local"))
        .withColumns(
            {
                "next_o3_aqi": F.max("o3_aqi").over(site_window.rangeBetween(1, 1)),
                "recent_mean": F.avg("o3_aqi").over(
                    site_window.rangeBetween(-LOOK_BACK_DAYS, 0)
                ),
                "season_sin": F.sin(angle),
                "season_cos": F.cos(angle),
            }
        )
        .withColumn("excess", F.col("o3_aqi") - F.col("recent_mean"))
    )


def fit_daily_change(daily: DataFrame) -> LinearModel:
    """Fit the day-over-day AQI change as the prior plus a ridge regression on its residuals."""
    residual = F.col("next_o3_aqi") - F.col("o3_aqi") - PRIOR.predict()
    training_data = build_ozone_features(daily).withColumn("surprise", residual)
    residual_model = fit_least_squares(
        training_data, FEATURE_COLUMNS, "surprise", PENALTIES
    ).model
    return PRIOR + residual_model if residual_model else PRIOR


def forecast(daily: DataFrame, change_model: LinearModel, start: date) -> DataFrame:
    """Return a finite `forecast` and the actual next-day AQI for each site-day from `start` on."""
    prediction = F.coalesce(finite(F.col("o3_aqi") + change_model.predict()), "o3_aqi")
    return (
        build_ozone_features(
            daily.filter(F.col("date_local") >= start - timedelta(LOOK_BACK_DAYS))
        )
        .filter(F.col("date_local") >= start)
        .select(*SITE_DAY_KEY, "o3_aqi", "next_o3_aqi", prediction.alias("forecast"))
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a persistence baseline (repeating today's value)."""
    metric_columns = {"forecast_rmse": "forecast", "persistence_rmse": "o3_aqi"}
    return forecasts.agg(
        F.count("next_o3_aqi").alias("checked_days"),
        *(
            F.sqrt(F.avg((F.col(prediction_column) - F.col("next_o3_aqi")) ** 2)).alias(
                metric
            )
            for metric, prediction_column in metric_columns.items()
        ),
    )


def forecast_ozone(
    spark: SparkSession, source: str, output: str, start: date
) -> DataFrame:
    """Train on the days before `start`, then forecast from `start` on with the saved model.

    Writes `model`, `forecasts` and `quality` under `output`, and returns the forecasts.
    """
    daily = read_clean(spark, source)
    store = Store.at(output)
    fit_daily_change(daily.filter(F.col("date_local") < start)).save(
        spark, store.child("model")
    )
    saved_model = LinearModel.load(spark, store.child("model"))
    forecasts = store.child("forecasts").replace(forecast(daily, saved_model, start))
    metrics = store.child("quality").replace(forecast_errors(forecasts))
    logger.info("quality of the forecasts: %s", metrics.first().asDict())
    return forecasts
