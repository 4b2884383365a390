"""Check that AQE splits partitions skewed by a hot join key when broadcasting is disabled."""

import re

import pytest
from pyspark.sql import functions as F

from plumeline.cleaning.deliveries import replace_site_days
from plumeline.quality.stations import site_identity_groups
from plumeline.reports.smog import smog_regions
from plumeline.schemas import MEASURE_COLUMNS
from plumeline.scratch import materialize
from plumeline.settings import MAX_BROADCAST_ROWS
from plumeline.streaming import alerts

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def small_partitions(configure):
    configure(
        {
            MAX_BROADCAST_ROWS.key: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def get_skew_join_types(plan: str) -> list[str]:
    """Return the type of each join whose skewed partitions were split."""
    return sorted(re.findall(r"Join\(skew=true\).*, (Inner|LeftOuter|LeftAnti)", plan))


def capture_final_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out


def make_range_df(spark, **columns):
    """Build a DataFrame from `id` expressions, materialized to prevent constant folding of keys."""
    exprs = [F.expr(sql_expr).alias(name) for name, sql_expr in columns.items()]
    return materialize(spark.range(ROW_COUNT, numPartitions=8).select(*exprs))


def make_site_readings(spark, site_num):
    place = dict.fromkeys(("address", "state", "county", "city"), "'same'")
    measures = dict.fromkeys(MEASURE_COLUMNS, "sqrt(id)")
    return make_range_df(
        spark, site_num=site_num, **place, date_local="DATE'2020'", **measures
    )


def test_upsert_splits_site_day_skewed_in_both_history_and_delivery(spark, capsys):
    delivery_df = make_site_readings(spark, "if(id % 3 > 0, 'hot', string(id))")
    history_df = delivery_df.withColumns(
        dict.fromkeys(("delivery", "change"), F.lit("earlier"))
    )
    merged_df = replace_site_days(history_df, delivery_df, "now")
    assert get_skew_join_types(capture_final_plan(merged_df, capsys)) == [
        "LeftAnti",
        "LeftOuter",
    ]


def test_uses_skew_join_when_all_sites_share_one_station(spark, capsys):
    stations_df = site_identity_groups(make_site_readings(spark, "string(id)"))
    assert "Inner" in get_skew_join_types(capture_final_plan(stations_df, capsys))
    assert stations_df.select("station_num", "station_sites").distinct().collect() == [
        ("0", ROW_COUNT)
    ]


def test_uses_skew_join_when_all_cities_share_one_dense_smog_region(spark, capsys):
    response_template = (
        '{"data": {"state": "S", "city": "%d", "location": {"coordinates": [%f, %f]}, '
        '"current": {"pollution": {"ts": "2025-07-01T10:00:00Z", "aqius": 99}}}}'
    )
    payload = f"binary(printf('{response_template}', id, 10 + sin(id) / 50, 20 + cos(7 * id) / 50))"
    regions_df = smog_regions(make_range_df(spark, message_id="id", payload=payload))
    assert {"Inner", "LeftOuter"} <= set(
        get_skew_join_types(capture_final_plan(regions_df, capsys))
    )
    assert regions_df.select("region_city", "region_cities").distinct().collect() == [
        ("0", ROW_COUNT)
    ]


def test_uses_skew_join_when_one_city_dominates_stream(spark, tmp_path, capsys):
    source, baselines_path, sink, checkpoint = (str(tmp_path / name) for name in "abcd")
    place = {"state": "'S'", "city": "if(id % 3 > 0, 'hot', string(id))"}
    live_df = make_range_df(
        spark, observation_id="id", **place, observed_at="TIMESTAMP'2025-07'", aqi="9"
    )
    live_df.write.parquet(source)
    baselines_df = make_range_df(
        spark, **place, month="7", baseline_aqi="1D", history_days="20"
    ).distinct()
    baselines_df.write.parquet(baselines_path)

    query = alerts.start_above_history(spark, source, baselines_path, sink, checkpoint)
    query.awaitTermination()
    query.explain()
    assert get_skew_join_types(capsys.readouterr().out) == ["Inner"]
    assert spark.read.parquet(sink).count() == ROW_COUNT
