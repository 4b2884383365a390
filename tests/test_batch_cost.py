"""Tests that write and shuffle volumes scale with batch size rather than stored state size."""

import uuid

import pyarrow.parquet as pq
import pytest

from plumeline.counters import grow_only
from plumeline.operators.relational import create_local_df
from plumeline.schemas import COUNTER_REPORT_SCHEMA, OBSERVATION_SCHEMA
from plumeline.settings import LOG_FAN_IN
from plumeline.streaming.results import current_rows
from tests.builders import add_parquet_file
from tests.compare import assert_same_rows
from tests.test_stream_restarts import JOBS, StreamHarness, make_observation

TABLE_UPDATE_JOBS = [
    "aqi_jumps",
    "fire_weather",
    "first_arrivals",
    "hot_spells",
    "latest_conditions",
    "leaderboards",
    "silences",
]


def make_reading(city, hours):
    weather = {"temperature": 35, "humidity": 10, "wind_speed": 20.0}
    return make_observation(
        hours, city=str(city), aqi=int(40 * hours) + (city < 3) * 500, **weather
    )


def count_written_and_shuffled_rows(spark, job_group):
    """Return the total output and shuffle write record counts for a Spark job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    return sum(s.outputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


@pytest.mark.parametrize("name", TABLE_UPDATE_JOBS)
def test_batch_cost_does_not_grow_with_state_size(spark, tmp_path, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def measure_batch_cost(num_cities):
        stream = StreamHarness(
            spark, tmp_path / str(num_cities), JOBS[name][0], OBSERVATION_SCHEMA
        )
        hours = (0, 0.5, 5, 5.2)
        stream.deliver(
            [
                make_reading(city, h)
                for city in range(num_cities)
                for h in hours[: 2 + city % 3]
            ]
        )
        query = stream.deliver([make_reading(city, 5.5) for city in range(10)])
        return count_written_and_shuffled_rows(spark, str(query.runId))

    (written_small, shuffled_small), (written_large, shuffled_large) = (
        measure_batch_cost(100),
        measure_batch_cost(1000),
    )
    assert 0 < written_large <= written_small + 5
    assert shuffled_large <= 1.2 * shuffled_small


def test_late_reading_updates_only_affected_hot_spell(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, JOBS["hot_spells"][0], OBSERVATION_SCHEMA)
    stream.deliver(
        [make_reading(city, hours) for city in range(20) for hours in (1, 30, 60)]
    )
    files_before = set(tmp_path.glob("output/**/*.parquet"))
    stream.deliver([make_reading(7, 2)])
    (new_file,) = set(tmp_path.glob("output/**/*.parquet")) ^ files_before
    changes = pq.read_table(
        new_file, columns=["city", "messages", "withdrawn"]
    ).to_pylist()
    assert sorted(tuple(row.values()) for row in changes) == [
        ("7", 1, True),
        ("7", 2, False),
    ]


def test_counter_merge_writes_only_reported_slots(spark, tmp_path):
    def merge(num_slots):
        reports = [
            {"counter_id": str(n), "replica_id": "r", "slot_value": n}
            for n in range(num_slots)
        ]
        batch_path = add_parquet_file(
            tmp_path / uuid.uuid4().hex, reports, COUNTER_REPORT_SCHEMA
        )
        grow_only.merge_reports(spark, batch_path, str(tmp_path / "state"))
        return set(tmp_path.glob("state/**/*.parquet"))

    assert sum(pq.read_metadata(file).num_rows for file in merge(1000) ^ merge(7)) == 7


def test_log_bounds_file_count_and_loses_no_data_after_interrupted_compaction(
    spark, tmp_path, configure, monkeypatch
):
    configure({LOG_FAN_IN.key: 3})
    log = grow_only.slot_table(spark, str(tmp_path / "log"))

    def append_slot(value):
        log.add(
            create_local_df(
                spark, [(str(value % 7), "r", value)], grow_only.SLOT_STATE_SCHEMA
            )
        )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(
            "plumeline.sources.tables.PartitionedTable.clear", lambda *_: 1 / 0
        )
        for value in range(4):
            append_slot(value)
    for value in range(3, 21):
        append_slot(value)
    assert len(list(tmp_path.glob("log/**/*.parquet"))) <= 9
    current_df = current_rows(
        spark, "merge-counters", str(tmp_path / "log"), str(tmp_path / "plain")
    )
    assert_same_rows(
        current_df, [(str(value % 7), "r", value) for value in range(14, 21)]
    )
