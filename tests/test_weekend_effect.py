"""The weekend effect report aggregates each site-week once, regardless of input partitioning."""

from plumeline.reports.patterns import weekend_effect
from tests.builders import make_daily_df, day
from tests.compare import assert_same_rows
from tests.task_load import count_aggregation_groups


def test_each_week_is_averaged_in_one_task(spark, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 8})
    dates = [day(offset) for offset in range(5, 145)]
    rows = [
        {"date_local": date, "no2_aqi": 40 if date.weekday() < 5 else 30}
        for date in dates
    ]
    lower_aqi_rows = [{"date_local": date, "no2_aqi": 1} for date in dates]
    effect_df = weekend_effect(make_daily_df(spark, rows + lower_aqi_rows))
    assert count_aggregation_groups(effect_df, "avg") == 20
    assert_same_rows(effect_df, [("S", "no2", 20, 40.0, 30.0, -25.0)])
