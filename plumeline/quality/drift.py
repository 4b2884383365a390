"""Detect sensors whose readings gradually drift from those of comparable sites.

Drift changes a sensor's gain, so sites are compared monthly on a log scale. Network-wide effects
(seasonality, long-term trend) and state-wide effects (weather) are removed first. A healthy site's
residuals are then noise around a constant, while a drifting site's are flat until a change point
and follow a linear trend after it.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import is_finite
from plumeline.functions.times import month_index, month_start
from plumeline.operators.panel import fit_period_effects
from plumeline.operators.relational import join_summary, deduplicate_by_key
from plumeline.schemas import SITE_KEY, SITE_DAY_KEY
from plumeline.scratch import materialize

MIN_DRIFT_MONTHS = 4

# Shrink the state's peer mean by adding this many pseudo-sites with a zero anomaly. An estimate
# from a single peer is mostly noise, and that peer may itself be drifting.
PEER_PRIOR = 4

# A slope must explain at least this fraction of the variation explained by the best step change.
# A step change indicates a relocated or replaced sensor.
SLOPE_TO_JUMP_FIT_RATIO = 0.9


def drifting_sensors(
    daily: DataFrame,
    pollutant: str = "no2",
    min_months: int = 12,
    min_score: float = 4.5,
    min_drift: float = 0.25,
    min_drift_per_year: float = 0.1,
) -> DataFrame:
    """Return one row per drifting site, with the estimated onset of the drift.

    `drift_start` and `last_month` are the first days of the onset month and the site's last month.
    `drift_per_year` and `total_drift` are relative to comparable sites: 0.3 means reading 30
    percent high, and -0.3 means reading 30 percent low. `score` is the slope in standard errors.
    A site is flagged if it has at least `min_months` of data, scores at least `min_score`, and has
    drifted by a factor of `1 + min_drift` in either direction. The rate must also be at least
    `min_drift_per_year`, since true concentrations change by a few percent a year.
    """
    fits = _fit_change_points(compute_site_residuals(daily, pollutant), min_months)
    best_jump = F.max("jump_explains").over(Window.partitionBy(*SITE_KEY))
    candidates = fits.withColumn("best_jump", best_jump).filter(
        F.col("after") >= MIN_DRIFT_MONTHS
    )
    best_fits = deduplicate_by_key(
        candidates, SITE_KEY, [F.desc("slope_explains"), F.asc("period")]
    )

    residual_variance = (F.col("variation") - F.col("slope_explains")) / (
        F.col("months_observed") - 3
    )
    score = F.sqrt(
        F.col("slope_explains") / F.greatest(residual_variance, F.lit(1e-12))
    )
    log_drift = F.col("slope") * (F.col("last_period") - F.col("period"))
    return best_fits.filter(
        (score >= min_score)
        & (F.abs(log_drift) >= math.log1p(min_drift))
        & (F.abs(12 * F.col("slope")) >= math.log1p(min_drift_per_year))
        & (F.col("slope_explains") >= SLOPE_TO_JUMP_FIT_RATIO * F.col("best_jump"))
    ).select(
        *SITE_KEY,
        month_start("period").alias("drift_start"),
        month_start("last_period").alias("last_month"),
        F.col("months_observed").cast("int"),
        F.when(F.col("slope") > 0, "up").otherwise("down").alias("direction"),
        F.expm1(12 * F.col("slope")).alias("drift_per_year"),
        F.expm1(log_drift).alias("total_drift"),
        score.alias("score"),
    )


def compute_site_residuals(daily: DataFrame, pollutant: str) -> DataFrame:
    """Compute each site's monthly log-concentration residual (`departure`) against its peers."""
    mean_col = f"{pollutant}_mean"
    site_months = materialize(
        daily.filter(
            all_not_null(*SITE_DAY_KEY) & is_finite(mean_col) & (F.col(mean_col) > 0)
        )
        .groupBy(*SITE_DAY_KEY)
        .agg(F.log(F.min(mean_col)).alias("level"))
        .groupBy(*SITE_KEY, month_index("date_local").alias("period"))
        .agg(F.avg("level").alias("value"), F.count("*").alias("days"))
    )
    network_effects = fit_period_effects(site_months, SITE_KEY).select(
        "period", "effect"
    )

    network_residual = F.col("value") - F.col("effect")
    anomaly = F.col("unusual")
    peer_effect = (F.col("state_sum") - anomaly) / (
        F.col("state_sites") - 1 + PEER_PRIOR
    )
    site_anomalies = site_months.join(network_effects, "period").withColumn(
        "unusual",
        network_residual - F.avg(network_residual).over(Window.partitionBy(*SITE_KEY)),
    )
    state_totals = site_anomalies.groupBy("state", "period").agg(
        F.sum(anomaly).alias("state_sum"), F.count("*").alias("state_sites")
    )
    return join_summary(site_anomalies, state_totals, ["state", "period"]).select(
        *SITE_KEY, "period", "days", (anomaly - peer_effect).alias("departure")
    )


def _fit_change_points(residuals: DataFrame, min_months: int) -> DataFrame:
    """Compute the variation explained by a slope and by a step change at each candidate month.

    Cumulative sums over later months give all of a site's fits in one sorted pass. Each month is
    weighted by the square root of its day count, because daily weather is autocorrelated.
    """
    site_window = Window.partitionBy(*SITE_KEY)
    post_onset_window = site_window.orderBy(F.desc("period")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    w = F.sqrt("days")
    residual, total_weight, t, y = map(F.col, ("departure", "weight", "t", "y"))
    centred = residuals.withColumns(
        {
            "months_observed": F.count("*").over(site_window),
            "last_period": F.max("period").over(site_window),
            "weight": F.sum(w).over(site_window),
            "t": F.col("period") - F.min("period").over(site_window),
            "y": residual
            - F.sum(w * residual).over(site_window) / F.sum(w).over(site_window),
        }
    ).filter(F.col("months_observed") >= max(min_months, MIN_DRIFT_MONTHS + 1))

    sum_w, sum_t, sum_tt, sum_y, sum_ty = (
        F.sum(w * term).over(post_onset_window) for term in (1, t, t * t, y, t * y)
    )
    ramp_sum = sum_t - t * sum_w
    ramp_variation = (
        sum_tt - 2 * t * sum_t + t * t * sum_w - ramp_sum * ramp_sum / total_weight
    )
    ramp_y_sum = sum_ty - t * sum_y
    return centred.withColumns(
        {
            "after": F.count("*").over(post_onset_window),
            "variation": F.sum(w * y * y).over(site_window),
            "slope": ramp_y_sum / ramp_variation,
            "slope_explains": ramp_y_sum * ramp_y_sum / ramp_variation,
            "jump_explains": sum_y * sum_y / (sum_w - sum_w * sum_w / total_weight),
        }
    )
