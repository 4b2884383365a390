"""Tests for models with no exact expected output, using holdout metrics and invariants."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plumeline.functions.columns import all_of
from plumeline.models import (
    aqi_imputation,
    ozone_forecast,
    queries,
    site_types,
    weather,
)
from plumeline.schemas import (
    AQI_COLUMNS,
    DAILY_SCHEMA,
    OBSERVATION_SCHEMA,
    SITE_KEY,
    WEATHER_COLUMNS,
)
from plumeline.sources.datasets import read_history, table_path
from plumeline.sqltext import load_sql
from tests import brute_force
from tests.builders import (
    add_parquet_file,
    make_daily_df,
    make_daily_rows,
    day,
    make_raw_df,
    make_df,
)
from tests.compare import assert_same_rows, assert_same_table, run_sql


def test_forecasts_cover_every_held_out_site_day(spark, data_dir, tmp_path):
    source_path = table_path(data_dir, "daily_history")
    forecasts_df = ozone_forecast.forecast_ozone(
        spark, source_path, str(tmp_path), date(2015, 1, 1)
    )
    expected = run_sql(data_dir, load_sql("models/held_out_ozone_days"))
    assert_same_table(forecasts_df.drop("forecast"), expected)

    pdf = forecasts_df.toPandas()
    assert np.isfinite(pdf.forecast).all()
    predictions = (pdf.forecast, pdf.o3_aqi)
    rmses = [
        np.mean((prediction - pdf.next_o3_aqi) ** 2) ** 0.5
        for prediction in predictions
    ]
    assert rmses[0] <= 0.95 * rmses[1]
    metrics_df = spark.read.parquet(str(tmp_path / "quality"))
    assert_same_rows(metrics_df, [(pdf.next_o3_aqi.count(), *rmses)])


def test_forecast_is_independent_of_future_rows_and_partitioning(
    spark, given_dir, tmp_path
):
    is_early = F.col("date_local") <= date(2015, 6, 30)
    altered_aqi = F.when(is_early, F.col("o3_aqi")).otherwise(500.0)
    history_df = (
        read_history(spark, given_dir).withColumn("o3_aqi", altered_aqi).repartition(5)
    )
    history_df.write.parquet(table_path(str(tmp_path), "daily_history"))
    assert_same_table(
        queries.forecast_next_day_ozone(spark, str(tmp_path))
        .where(is_early)
        .drop("next_o3_aqi"),
        queries.forecast_next_day_ozone(spark, given_dir)
        .where(is_early)
        .drop("next_o3_aqi"),
    )


def test_forecast_falls_back_to_prior_without_training_data(spark, tmp_path):
    source_path = add_parquet_file(
        tmp_path / "in",
        make_daily_rows({"o3_aqi": aqi} for aqi in (7, 9)),
        DAILY_SCHEMA,
    )
    forecasts_df = ozone_forecast.forecast_ozone(
        spark, source_path, str(tmp_path / "out"), day(0)
    )
    assert_same_rows(
        forecasts_df.select("forecast", "next_o3_aqi"), [(7.0, 9.0), (8.75, None)]
    )


def test_model_trained_on_short_single_site_history_beats_persistence(spark, given_dir):
    history_df = read_history(spark, given_dir)
    holdout_start = date(2015, 1, 1)
    features_df = ozone_forecast.build_ozone_features(
        history_df.where(F.col("date_local") < holdout_start)
    )
    examples_pdf = (
        features_df.where(F.isnotnull("next_o3_aqi"))
        .toPandas()
        .sort_values("date_local")
    )
    site_pdfs = [
        group for _, group in examples_pdf.groupby(list(SITE_KEY)) if len(group) >= 100
    ]

    def compute_rmse_ratio(site_pdf, num_examples):
        last_row = site_pdf.iloc[num_examples - 1]
        site_history_df = history_df.where(
            all_of(F.col(name) == last_row[name] for name in SITE_KEY)
        )
        train_df = site_history_df.where(
            F.col("date_local") <= last_row.date_local + timedelta(1)
        )
        model = ozone_forecast.fit_daily_change(train_df)
        forecasts_df = ozone_forecast.forecast(history_df, model, holdout_start)
        metrics = ozone_forecast.forecast_errors(forecasts_df).first()
        return metrics.forecast_rmse / metrics.persistence_rmse

    for site_pdf in site_pdfs[:: len(site_pdfs) // 3]:
        ratio_at_99 = compute_rmse_ratio(site_pdf, 99)
        ratio_at_100 = compute_rmse_ratio(site_pdf, 100)
        assert (
            max(ratio_at_99, ratio_at_100) <= 0.98
            and abs(ratio_at_99 - ratio_at_100) < 0.005
        )


def test_classifier_separates_dust_from_fine_particles_on_holdout(
    spark, given_dir, tmp_path
):
    source_path = table_path(given_dir, "observations")
    scores_df = weather.classify_pollutant(
        spark, source_path, str(tmp_path), queries.HOLDOUT_START_TIME
    )
    holdout = run_sql(given_dir, load_sql("models/held_out_particle_readings"))
    passthrough_columns = ["observation_id", "pollutant"]
    assert_same_table(
        scores_df.select(passthrough_columns), holdout.select(passthrough_columns)
    )
    assert_same_table(scores_df, queries.classify_main_pollutant(spark, given_dir))

    pdf = scores_df.toPandas().merge(holdout.to_pandas())
    probabilities = pdf.p1_probability.to_numpy()
    is_dust = pdf.pollutant == "p1"
    assert ((pdf.predicted == "p1") == (probabilities >= 0.5)).all()
    assert pdf.groupby(list(WEATHER_COLUMNS)).p1_probability.nunique().max() == 1
    auc = brute_force.roc_auc(probabilities[is_dust], probabilities[~is_dust])
    assert auc >= 0.8
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics.roc_auc == pytest.approx(auc, abs=1e-12)
    assert metrics.accuracy == pytest.approx((pdf.predicted == pdf.pollutant).mean())


def test_roc_auc_distinguishes_nearly_equal_scores(spark, as_if_huge):
    rows = [
        {"pollutant": "p1" if n > 9 else "p2", "p1_probability": n * 1e-9}
        for n in range(30)
    ]
    scores_df = make_df(
        spark, rows, "pollutant string, p1_probability double, predicted string"
    )
    assert weather.evaluate_classifier(scores_df).first().roc_auc == 1


@pytest.mark.parametrize(
    "seen, chance", [([], 0.5), (["p1"], 1.0), (["p2", "p2"], 0.0)]
)
def test_classifier_predicts_base_rate_with_fewer_than_two_classes(spark, seen, chance):
    def make_observations_df(pollutants):
        features = dict.fromkeys(WEATHER_COLUMNS, 1)
        return make_df(
            spark,
            [{**features, "pollutant": name} for name in pollutants],
            OBSERVATION_SCHEMA,
        )

    scores_df = weather.score_dust(
        make_observations_df(["p1"]),
        weather.fit_dust_classifier(make_observations_df(seen)),
    )
    assert scores_df.first().p1_probability == chance
    assert weather.evaluate_classifier(scores_df).first().roc_auc is None


def load_raw_readings(data_dir):
    return run_sql(data_dir, load_sql("models/raw_peaks"))


def test_imputation_covers_missing_aqi_rows_and_is_monotonic(spark, data_dir):
    readings = load_raw_readings(data_dir)
    estimates_df = queries.impute_missing_aqi(spark, data_dir)
    missing_aqi = readings.filter(readings["aqi"].is_null()).drop_columns("aqi")
    assert_same_table(estimates_df.drop("estimated_aqi"), missing_aqi)
    for _, group in estimates_df.toPandas().sort_values("day_max").groupby("pollutant"):
        assert group.estimated_aqi.is_monotonic_increasing
        assert group.estimated_aqi.between(0, math.inf, inclusive="left").all()
        assert group.groupby("day_max").estimated_aqi.nunique().max() == 1


def test_imputed_aqi_matches_observed_aqi_for_same_daily_max(spark, given_dir):
    labeled_pdf = load_raw_readings(given_dir).to_pandas().dropna(subset="aqi")
    mean_aqi_pdf = labeled_pdf.groupby(
        ["pollutant", "day_max"], as_index=False
    ).aqi.mean()
    joined_pdf = (
        queries.impute_missing_aqi(spark, given_dir).toPandas().merge(mean_aqi_pdf)
    )
    assert len(joined_pdf) > 1000
    assert ((joined_pdf.estimated_aqi - joined_pdf.aqi).abs() <= 1).mean() >= 0.99


def test_imputation_pools_violators_interpolates_and_clamps_out_of_range(spark):
    labeled = [("-1", "-5"), ("0", "0"), ("1", "12"), ("2", "8"), ("4", "30")]
    unlabeled = [(peak, None) for peak in ("-9", "1", "3", "99")]
    rows = [
        {"co_1st_max_value": peak, "co_aqi": aqi} for peak, aqi in labeled + unlabeled
    ]
    without_so2 = [{**row, "so2_1st_max_value": None, "so2_aqi": None} for row in rows]
    only_so2_peak = {"so2_aqi": "NaN", "co_1st_max_value": "n/a"}
    estimates_df = aqi_imputation.estimate_missing_aqi(
        make_raw_df(spark, [*without_so2, only_so2_peak])
    )
    expected_co = [
        ("co", -9.0, 0.0),
        ("co", 1.0, 10.0),
        ("co", 3.0, 20.0),
        ("co", 99.0, 30.0),
    ]
    assert_same_rows(
        estimates_df.select(estimates_df.columns[4:]),
        [*expected_co, ("so2", 1.0, None)],
    )


def assert_good_clustering(sites_pdf: pd.DataFrame):
    means = sites_pdf[[f"avg_{aqi}" for aqi in AQI_COLUMNS]]
    z_scores = (means - means.mean()) / means.std(ddof=0).where(
        means.nunique() > 1, math.inf
    )
    centroids = z_scores.groupby(sites_pdf.cluster).mean()
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(len(centroids)))
    assert len(centroids) == min(4, len(z_scores.drop_duplicates()))
    assigned_distances = distances[sites_pdf.index, sites_pdf.cluster]
    assert sites_pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(sites_pdf.distance <= distances.min(axis=1) + 1e-9) >= 0.99
    if len(sites_pdf) >= 50:
        quartiles = np.array_split(z_scores.sort_values("avg_no2_aqi").to_numpy(), 4)
        assert (sites_pdf.distance**2).sum() <= sum(
            ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles
        )


def test_sites_are_assigned_to_nearest_centroid(spark, data_dir):
    sites_df = queries.cluster_sites(spark, data_dir)
    profiles = run_sql(data_dir, load_sql("models/site_profiles"))
    assert_same_table(sites_df.drop("cluster", "distance"), profiles)
    assert_good_clustering(sites_df.toPandas())


@pytest.mark.parametrize(
    "ozone",
    [[1], [5] * 9, [1, 2], [1, 1, 2, 2, 3], [1, 2, 3, 4], [0] * 3000 + [1, 2, 900]],
)
def test_uses_as_many_clusters_as_distinct_profiles_allow(spark, ozone):
    rows = [
        {**dict.fromkeys(AQI_COLUMNS, 0.1), "site_num": str(i), "o3_aqi": aqi}
        for i, aqi in enumerate(ozone)
    ]
    sites_df, _ = site_types.find_site_types(
        site_types.site_profiles(make_daily_df(spark, rows))
    )
    assert_good_clustering(sites_df.toPandas())


def test_clusters_are_reproduced_after_repartition_and_from_saved_model(
    spark, given_dir, tmp_path
):
    source_path = table_path(given_dir, "daily_history")
    model_path = str(tmp_path)
    sites_df = site_types.cluster_sites(spark, source_path, model_path)
    repartitioned_df = site_types.site_profiles(
        read_history(spark, given_dir)
    ).repartition(7)
    assert_same_table(site_types.find_site_types(repartitioned_df)[0], sites_df)
    assert_same_table(site_types.assign_sites(spark, source_path, model_path), sites_df)
