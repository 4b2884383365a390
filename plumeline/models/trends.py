"""Long-term AQI trends that account for outliers, seasonality or monitoring network changes."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import finite, is_finite
from plumeline.functions.times import month_index, month_start
from plumeline.operators.huber import fit_huber_regression
from plumeline.operators.panel import fit_period_effects
from plumeline.operators.relational import aggregate_by_pollutant
from plumeline.schemas import SITE_KEY, SITE_DAY_KEY
from plumeline.scratch import materialize

# Reference date (t = 0) for the fitted intercepts.
ORIGIN_DATE = date(2010, 1, 1)
DAYS_PER_YEAR = 365.25

_SEASONAL_FIT_SCHEMA = (
    "state string, pollutant string, n_rows bigint, "
    "intercept double, trend_per_year double, amplitude double, rmse double"
)


def robust_state_trend(
    daily: DataFrame, pollutant: str = "no2", delta: float = 10.0
) -> DataFrame:
    """Fit each state's AQI trend in points per day, using Huber loss with threshold `delta`."""
    aqi = F.col(f"{pollutant}_aqi")
    valid_rows = daily.where(all_not_null("state", "date_local") & is_finite(aqi))
    return fit_huber_regression(valid_rows, ["state"], _days_since_origin(), aqi, delta)


def network_adjusted_trend(daily: DataFrame, pollutant: str = "no2") -> DataFrame:
    """Compute the monthly mean AQI across sites, both raw and adjusted for which sites reported.

    The raw mean drops when low-pollution sites join the network, even if air quality is unchanged.
    """
    aqi_column = f"{pollutant}_aqi"
    site_month_means = (
        daily.where(all_not_null(*SITE_DAY_KEY) & is_finite(aqi_column))
        .groupBy(*SITE_KEY, month_index("date_local").alias("period"))
        .agg(F.avg(aqi_column).alias("value"))
    )
    return fit_period_effects(materialize(site_month_means), SITE_KEY).select(
        month_start("period").alias("month_start"),
        F.col("units").alias("sites"),
        "raw_mean",
        F.col("effect").alias("adjusted_mean"),
    )


def seasonal_trend_model(daily: DataFrame) -> DataFrame:
    """Fit the AQI as a linear trend plus an annual sinusoid for each state and pollutant.

    The model depends only on the date, so the daily count, mean and variance are sufficient
    statistics, and each group has at most one row per date. Only groups that cover all twelve
    calendar months are fitted.
    """

    def build_daily_aggregates(pollutant: str) -> dict[str, Column]:
        aqi = finite(f"{pollutant}_aqi")
        return {"n": F.count(aqi), "mean": F.avg(aqi), "variance": F.var_pop(aqi)}

    valid_rows = daily.where(all_not_null("state", "date_local"))
    return (
        aggregate_by_pollutant(
            valid_rows, ["state", "date_local"], build_daily_aggregates
        )
        .where(F.col("n") > 0)
        .withColumns(
            {"t": _days_since_origin() / DAYS_PER_YEAR, "month": F.month("date_local")}
        )
        .drop("date_local")
        .groupBy("state", "pollutant")
        .applyInPandas(_fit_trend_and_cycle, _SEASONAL_FIT_SCHEMA)
    )


def _fit_trend_and_cycle(key: tuple[str, str], days: pd.DataFrame) -> pd.DataFrame:
    if days["month"].nunique() < 12:
        return pd.DataFrame()
    t, n, mean, variance = (
        days[name].to_numpy() for name in ("t", "n", "mean", "variance")
    )
    design = np.column_stack(
        [np.ones_like(t), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
    )
    coefs = np.linalg.lstsq(
        design * np.sqrt(n)[:, None], mean * np.sqrt(n), rcond=None
    )[0]
    rmse = np.sqrt(np.average(variance + (mean - design @ coefs) ** 2, weights=n))
    return pd.DataFrame(
        [(*key, n.sum(), coefs[0], coefs[1], np.hypot(*coefs[2:]), rmse)]
    )


def _days_since_origin() -> Column:
    return F.datediff("date_local", F.lit(ORIGIN_DATE))
