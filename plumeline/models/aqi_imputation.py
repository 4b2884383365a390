"""AQI imputation for raw records that have a daily peak but no AQI.

The AQI is an increasing, piecewise linear function of concentration. Isotonic regression learns it
from the records that have both values, without needing the breakpoints.
"""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.cleaning.daily import cast_daily_columns
from plumeline.cleaning.jobs import read_delivery
from plumeline.functions.numbers import finite
from plumeline.operators.relational import unpivot_pollutants
from plumeline.schemas import SITE_DAY_KEY
from plumeline.scratch import materialize
from plumeline.sources.stores import Store

# Relative width of the log-scale bins that group peaks into curve points. This is far finer than
# monitor resolution, and keeps a curve under 10,000 points per order of magnitude.
PEAK_RESOLUTION = 0.00025


def extract_daily_peaks(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per record and pollutant with a finite `day_max`, plus `aqi` if finite."""
    return unpivot_pollutants(
        cast_daily_columns(raw),
        SITE_DAY_KEY,
        lambda p: {"day_max": finite(f"{p}_day_max"), "aqi": finite(f"{p}_aqi")},
    ).filter(F.isnotnull("day_max"))


def fit_aqi_curves(training_data: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Fit a non-decreasing curve of AQI against daily peak for each pollutant with training data."""
    peak = F.col("day_max")
    binned = materialize(
        training_data.groupBy(
            "pollutant", F.sign(peak), F.floor(F.log(F.abs(peak)) / PEAK_RESOLUTION)
        )
        .agg(
            F.min(peak).alias("day_max"),
            F.avg("aqi").alias("aqi"),
            F.count("*").alias("lines"),
        )
        .select("pollutant", "day_max", "aqi", "lines")
    )
    estimator = IsotonicRegression(
        featuresCol="day_max", labelCol="aqi", weightCol="lines"
    )
    return {
        pollutant: estimator.setPredictionCol(pollutant).fit(
            binned.filter(F.col("pollutant") == pollutant)
        )
        for (pollutant,) in binned.select("pollutant").distinct().collect()
    }


def estimate_missing_aqi(raw: DataFrame) -> DataFrame:
    """Estimate the AQI for each raw record and pollutant with a finite peak but no finite AQI.

    The estimate is null for pollutants with no training data.
    """
    peaks = extract_daily_peaks(raw)
    missing_aqi = peaks.filter(F.isnull("aqi"))
    estimate = F.lit(None).cast("double")
    for pollutant, model in fit_aqi_curves(peaks.filter(F.isnotnull("aqi"))).items():
        missing_aqi = model.transform(missing_aqi)
        clipped_prediction = F.greatest(pollutant, F.lit(0.0))
        estimate = F.when(
            F.col("pollutant") == pollutant, clipped_prediction
        ).otherwise(estimate)
    return missing_aqi.select(
        *SITE_DAY_KEY, "pollutant", "day_max", estimate.alias("estimated_aqi")
    )


def impute_aqi(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite `output` with AQI estimates for a raw delivery. Source values are never modified."""
    return Store.at(output).replace(estimate_missing_aqi(read_delivery(spark, source)))
