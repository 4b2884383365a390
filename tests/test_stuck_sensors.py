"""Check that stuck runs are reported in full and healthy readings create no aggregation groups."""

import pytest

from plumeline.quality.readings import stuck_sensor_runs
from tests.builders import make_daily_df, day
from tests.compare import assert_same_rows
from tests.task_load import count_aggregation_groups


def readings(means):
    return [{"no2_mean": mean, "no2_day_max": 999} for mean in means]


def test_only_long_runs_create_aggregation_groups(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    runs_df = stuck_sensor_runs(
        make_daily_df(spark, readings([*range(200), *[7] * 6, *[8] * 4]))
    )
    assert count_aggregation_groups(runs_df, "count") == 1
    assert_same_rows(runs_df, [("S", "C", "1", day(200), day(205), 6, 7.0, 999.0)])


@pytest.mark.parametrize("min_days", [0, 1, 2, 5, 6, 8])
def test_run_boundaries_are_independent_of_min_days(spark, min_days):
    df = make_daily_df(
        spark, readings([*[1] * 5, 2, *[1] * 4, *[3] * 3, None, *[3] * 4])
    )
    all_runs = [(0, 4, 5), (5, 5, 1), (6, 9, 4), (10, 17, 7)]
    assert_same_rows(
        stuck_sensor_runs(df, min_days=min_days).select(
            "first_date", "last_date", "run_days"
        ),
        [
            (day(first), day(last), days)
            for first, last, days in all_runs
            if days >= min_days
        ],
    )
