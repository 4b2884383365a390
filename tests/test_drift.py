"""Tests that drift detection flags exactly the drifts injected into a synthetic sensor network."""

import math

import numpy as np
import pytest

from plumeline.quality import queries
from plumeline.quality.drift import drifting_sensors
from tests.builders import make_daily_df, day

DAYS = np.arange(4 * 365)


def log_drift_ramp(start_day, annual_rate):
    return np.maximum(DAYS - start_day, 0) / 365 * math.log1p(annual_rate)


# Log-scale offsets that simulate sensor faults, keyed by site number.
INJECTED_FAULTS = {
    "3": log_drift_ramp(600, 0.4),
    "20": log_drift_ramp(900, -0.35),
    "30": log_drift_ramp(500, 0.6),
    "7": (DAYS > 700) * 0.7,
    "8": (DAYS % 400 == 399) * 4.0,
}


@pytest.fixture(scope="module")
def found(spark):
    """Return the drifts detected in a synthetic two-state network, keyed by site number.

    The data has seasonality, per-state weather, a shared downward trend and late-starting sites.
    """
    rng = np.random.default_rng(1)
    weather = {state: np.repeat(rng.normal(0, 0.3, 365), 4) for state in "AB"}
    shared_signal = 0.3 * np.cos(2 * np.pi * DAYS / 365) + log_drift_ramp(500, -0.2)
    rows = []
    for site_index in range(31):
        site, state = str(site_index), "AB"[site_index % 2]
        log_level = (
            rng.normal(2.5, 0.5)
            + shared_signal
            + weather[state]
            + INJECTED_FAULTS.get(site, 0)
        )
        values = np.exp(log_level + rng.normal(0, 0.3, len(DAYS)))
        reported_days = (
            DAYS[::11]
            if site == "30"
            else DAYS[800 * (site_index > 25) :: 1 + site_index % 3]
        )
        rows += [
            {
                "state": state,
                "site_num": site,
                "date_local": day(int(d)),
                "no2_mean": values[d],
            }
            for d in reported_days
        ]
    edge_case_rows = [
        {**rows[0], "no2_mean": value}
        for value in (None, math.nan, math.inf, 0.0, -1.0)
    ]
    null_key_rows = [{**rows[0], "county": None}, {**rows[0], "date_local": None}]
    drifts_df = drifting_sensors(
        make_daily_df(spark, rows + rows[:500] + edge_case_rows + null_key_rows)
    )
    return {row.site_num: row for row in drifts_df.collect()}


def test_detects_only_gradual_drift(found):
    directions = {site: row.direction for site, row in found.items()}
    assert directions == {"3": "up", "20": "down", "30": "up"}


def test_sparse_site_is_evaluated_in_every_month(found):
    assert found["30"].months_observed == 48


@pytest.mark.parametrize("site, start, per_year", [("3", 600, 0.4), ("20", 900, -0.35)])
def test_estimates_drift_start_and_rate(found, site, start, per_year):
    assert abs((found[site].drift_start - day(start)).days) <= 120
    assert found[site].drift_per_year == pytest.approx(per_year, abs=0.08)


def test_sample_data_has_few_drifting_sites(spark, given_dir):
    drifts = queries.sensor_drift_detection(spark, given_dir).collect()
    assert 1 <= len(drifts) <= 8
    assert all(row.drift_start < row.last_month for row in drifts)


def test_noise_is_not_flagged_as_drift(spark, awkward_dir):
    assert queries.sensor_drift_detection(spark, awkward_dir).collect() == []
