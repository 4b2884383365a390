"""Check exact regression fits against MLlib and dense solutions on the full dataset."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from plumeline.models import queries, trends
from plumeline.operators.huber import fit_huber_regression
from plumeline.operators.panel import fit_period_effects
from plumeline.operators.regression import fit_least_squares
from plumeline.operators.relational import create_local_df
from plumeline.sqltext import load_sql
from tests import brute_force
from tests.builders import make_daily_df
from tests.compare import assert_same_rows, assert_same_table, run_sql


def load_finite_readings(data_dir):
    return run_sql(data_dir, load_sql("models/trend_readings")).to_pandas()


def test_weather_model_matches_dense_fit(spark, data_dir):
    examples = run_sql(data_dir, load_sql("models/weather_features"))
    design = np.array([[1, *features] for features in examples["features"].to_pylist()])
    label = examples["label"].to_numpy()
    coefs = np.linalg.lstsq(design, label, rcond=None)[0]
    mse = np.mean((label - design @ coefs) ** 2)
    names = ["intercept", "temperature", "air_pressure", "humidity", "wind_speed"]
    assert_same_rows(
        queries.fit_linear(spark, data_dir),
        [
            (*term, len(label), mse**0.5, 1 - mse / label.var())
            for term in zip(names, coefs)
        ],
    )


def test_weather_model_matches_mllib_on_assembled_features(spark, given_dir):
    features = queries.assemble_features(spark, given_dir)
    model = LinearRegression().fit(
        features.withColumn("features", array_to_vector("features"))
    )
    coefs = [row.coefficient for row in queries.fit_linear(spark, given_dir).collect()]
    assert coefs == pytest.approx([model.intercept, *model.coefficients], rel=1e-6)


def test_fit_is_exact_with_constant_and_collinear_features(spark):
    df = spark.range(50, numPartitions=7).selectExpr(
        "id AS a", "id * 2 AS twice", "0.1D AS flat", "3 + 5 * id AS y"
    )
    fit = fit_least_squares(df, ["a", "twice", "flat"], "y")
    assert (fit.n_rows, fit.rmse, fit.r2, fit.model.weights["flat"]) == (
        50,
        0.0,
        1.0,
        0.0,
    )
    assert df.agg(F.max(F.abs(fit.model.predict() - F.col("y")))).first()[0] < 1e-9
    assert fit_least_squares(df, ["a"], "flat").r2 is None


def assert_minimum_huber_loss(fit, x, y):
    recomputed_loss = brute_force.huber_loss(y - fit.intercept - fit.slope * x)
    assert fit.n_rows == len(x)
    assert fit.mean_loss == pytest.approx(recomputed_loss, rel=1e-8, abs=1e-9)
    assert fit.mean_loss == pytest.approx(
        brute_force.min_huber_loss(x, y), rel=1e-8, abs=1e-9
    )


def test_robust_trends_minimize_huber_loss(spark, data_dir):
    by_state = (
        load_finite_readings(data_dir).query("pollutant == 'no2'").groupby("state")
    )
    fits = {
        row.state: row for row in queries.robust_state_trend(spark, data_dir).collect()
    }
    assert set(fits) == {
        state for state, state_pdf in by_state if state_pdf.x.nunique() > 1
    }
    for state, fit in fits.items():
        state_pdf = by_state.get_group(state)
        assert_minimum_huber_loss(
            fit, state_pdf.x.to_numpy(float), state_pdf.aqi.to_numpy()
        )


def test_huber_regression_converges_on_small_samples_with_outliers(spark, as_if_huge):
    rng = np.random.default_rng(5)
    groups = {}
    for group in range(150):
        x = np.append(
            rng.integers(0, rng.choice([3, 2000]), rng.integers(1, 12)), 2001.0
        )
        groups[group] = x, np.round(
            rng.standard_cauchy(len(x)) * rng.choice([0, 1, 30, 3000])
        )
    rows = [
        (group, *map(float, point)) for group in groups for point in zip(*groups[group])
    ]
    points_df = create_local_df(spark, rows, "k int, x double, y double")
    fits = fit_huber_regression(
        points_df, ["k"], F.col("x"), F.col("y"), 10.0
    ).collect()
    assert sorted(fit.k for fit in fits) == list(groups)
    for fit in fits:
        assert_minimum_huber_loss(fit, *groups[fit.k])


def test_network_adjustment_matches_fit_with_site_and_month_dummies(spark, data_dir):
    readings = load_finite_readings(data_dir).query(
        "pollutant == 'no2' and has_site_day"
    )
    readings["site"] = readings.groupby(["state", "county", "site_num"]).ngroup()
    panel = readings.groupby(["site", "month_start"], as_index=False).aqi.mean()
    design = np.hstack([pd.get_dummies(panel.month_start), pd.get_dummies(panel.site)])
    months = panel.groupby("month_start").aqi.agg(["size", "mean"])
    months["effect"] = np.linalg.lstsq(design * 1.0, panel.aqi, rcond=1e-10)[0][
        : len(months)
    ]

    expected = []
    components = brute_force.find_components(
        months.index, zip(panel.month_start, panel.site)
    )
    for month, site_count, mean, effect in months.itertuples():
        component = months[months.index.isin(components[month])]
        offset = np.average(
            component["mean"] - component["effect"], weights=component["size"]
        )
        expected.append((month, site_count, mean, effect + offset))
    assert_same_rows(queries.network_adjusted_trend(spark, data_dir), expected)


def test_matrix_free_network_adjustment_matches_matrix_solver(
    spark, awkward_dir, request
):
    expected_df = queries.network_adjusted_trend(spark, awkward_dir)
    request.getfixturevalue("as_if_huge")
    assert_same_table(queries.network_adjusted_trend(spark, awkward_dir), expected_df)


def test_recovers_period_effects_from_chain_of_two_period_units(spark):
    cells = [
        (n, n + step, 50.0 * (n % 7) + (n + step) / 10)
        for n in range(600)
        for step in (0, 1)
    ]
    cells += [(f"crowd {n}", step, step / 10) for n in range(5000) for step in (0, 1)]
    rows = [(str(unit), period, value) for unit, period, value in cells]
    panel_df = create_local_df(spark, rows, "unit string, period int, value double")
    effects = [row.effect for row in fit_period_effects(panel_df, ["unit"]).collect()]
    assert np.diff(effects) == pytest.approx(0.1, abs=1e-7)


def test_trend_controls_for_new_site_and_adjusts_disconnected_months_separately(spark):
    cells = [
        ("a", 1, 40),
        ("a", 2, 40),
        ("b", 2, 10),
        ("c", 5, 7),
        ("c", 6, 9),
        ("d", 9, 3),
    ]
    rows = [
        {"site_num": site, "date_local": date(2020, month, 9), "no2_aqi": aqi}
        for site, month, aqi in cells
    ]
    trend_df = trends.network_adjusted_trend(make_daily_df(spark, rows))
    assert_same_rows(
        trend_df.select(F.month("month_start"), "raw_mean", "adjusted_mean"),
        [(1, 40.0, 30.0), (2, 25.0, 30.0), (5, 7.0, 7.0), (6, 9.0, 9.0), (9, 3.0, 3.0)],
    )


def test_seasonal_models_match_dense_fits(spark, data_dir):
    expected = []
    for key, group_pdf in load_finite_readings(data_dir).groupby(
        ["state", "pollutant"]
    ):
        if group_pdf.month.nunique() == 12:
            t = group_pdf.x.to_numpy() / 365.25
            design = np.column_stack(
                [t**0, t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            )
            coefs = np.linalg.lstsq(design, group_pdf.aqi, rcond=None)[0]
            rmse = np.mean((group_pdf.aqi - design @ coefs) ** 2) ** 0.5
            expected.append(
                (*key, len(group_pdf), *coefs[:2], np.hypot(*coefs[2:]), rmse)
            )
    assert expected
    assert_same_rows(queries.seasonal_trend_model(spark, data_dir), expected)
