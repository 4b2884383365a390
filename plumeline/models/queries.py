"""Queries that fit models on a data directory's tables, with outputs in shared scratch storage."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from plumeline.models import aqi_imputation, ozone_forecast, site_types, trends, weather
from plumeline.operators import regression
from plumeline.schemas import WEATHER_COLUMNS
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import read_history, read_table, table_path

# Data at or after these cutoffs is held out from training and used for evaluation.
HOLDOUT_START_DATE = date(2015, 1, 1)
HOLDOUT_START_TIME = datetime(2025, 7, 2, tzinfo=UTC)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each observation's weather columns into a feature array, with AQI as the label."""
    observations = read_table(spark, data_dir, "observations")
    return regression.assemble_features(
        observations, WEATHER_COLUMNS, "aqi", ["observation_id"]
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of live AQI on weather and return its coefficients."""
    return weather.aqi_on_weather(read_table(spark, data_dir, "observations"))


def classify_main_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dominant pollutant (PM10 or PM2.5) from weather for held-out observations."""
    source = table_path(data_dir, "observations")
    output = new_scratch_path(spark, "dust-model")
    return weather.classify_pollutant(spark, source, output, HOLDOUT_START_TIME)


def robust_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust NO2 AQI trend for each state."""
    return trends.robust_state_trend(read_history(spark, data_dir))


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly NO2 AQI, adjusted for sites joining and leaving the network."""
    return trends.network_adjusted_trend(read_history(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the long-term trend per state and pollutant, controlling for annual seasonality."""
    return trends.seasonal_trend_model(read_history(spark, data_dir))


def forecast_next_day_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's ozone AQI for held-out site-days."""
    source = table_path(data_dir, "daily_history")
    output = new_scratch_path(spark, "ozone-model")
    return ozone_forecast.forecast_ozone(spark, source, output, HOLDOUT_START_DATE)


def impute_missing_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing AQI values in raw records from the daily peak."""
    source = table_path(data_dir, "daily_raw")
    return aqi_imputation.impute_aqi(
        spark, source, new_scratch_path(spark, "aqi-estimates")
    )


def cluster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four types by pollutant profile."""
    source = table_path(data_dir, "daily_history")
    return site_types.cluster_sites(
        spark, source, new_scratch_path(spark, "site-types")
    )
