"""Check that streams restarted after each input batch produce the same result as a single run.

Some micro-batches are replayed to simulate recovery from a crash just before the checkpoint
commit.
"""

import os
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumeline.quality.feed import late_message_losses
from plumeline.schemas import FEED_RECORD_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA
from plumeline.sources.datasets import table_path
from plumeline.sources.logs import VersionedTable
from plumeline.sources.topics import FolderTopic, format_messages_as_text
from plumeline.sqltext import load_sql
from plumeline.streaming import (
    alerts,
    codec,
    feed,
    queries,
    readings,
    sessions,
    spikes,
    windows,
)
from plumeline.streaming.running import (
    await_all,
    for_each_batch,
    read_observation_stream,
)
from tests.builders import (
    add_parquet_file,
    make_arrow_table,
    at,
    day,
    make_message_rows,
    make_df,
)
from tests.compare import assert_same_rows, assert_same_table, run_sql


@dataclass
class StreamHarness:
    """Run a streaming job with isolated source, output and checkpoint directories."""

    spark: object
    folder: Path
    start: Callable
    schema: object

    @property
    def output(self) -> str:
        return str(self.folder / "output")

    def deliver(self, rows, **options):
        add_parquet_file(self.folder / "source", rows, self.schema)
        return self.run(**options)

    def run(self, **options):
        source = str(self.folder / "source")
        checkpoint = str(self.folder / "checkpoint")
        query = self.start(self.spark, source, self.output, checkpoint, **options)
        query.awaitTermination()
        return query

    def repeat_last_batch(self):
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == last_batch_id


def make_table_reader(layout):
    return lambda spark, path: layout.at(spark, path).read()


def start_fire_weather(spark, source, *locations):
    return spikes.start_fire_weather(spark, source, source, *locations)


# Maps each result name to (job start function, input table, output reader).
JOBS = {
    "aqi_jumps": (
        spikes.start_aqi_jumps,
        "observations",
        make_table_reader(spikes.AQI_JUMPS),
    ),
    "fire_weather": (
        start_fire_weather,
        "observations",
        make_table_reader(spikes.FIRE_WEATHER),
    ),
    "hot_spells": (
        sessions.start_hot_spells,
        "observations",
        make_table_reader(sessions.HOT_SPELLS),
    ),
    "silences": (
        sessions.start_silence_watch,
        "observations",
        lambda spark, path: sessions.SilenceTable(spark, path).read(),
    ),
    "sliding_aqi": (
        windows.start_sliding_aqi,
        "observations",
        make_table_reader(windows.SLIDING_AQI),
    ),
    "feed_health": (
        windows.start_feed_health,
        "observations",
        make_table_reader(windows.FEED_HEALTH),
    ),
    "leaderboards": (
        readings.start_leaderboards,
        "observations",
        make_table_reader(readings.LEADERBOARDS),
    ),
    "first_arrivals": (
        readings.start_deduplication,
        "observations",
        make_table_reader(readings.UNIQUE_READINGS),
    ),
    "latest_conditions": (
        readings.start_latest_conditions,
        "observations",
        lambda spark, path: readings.conditions_table(spark, path).read(),
    ),
    "replayed_messages": (
        feed.start_replay,
        "observations",
        lambda spark, path: format_messages_as_text(
            FolderTopic(path).read(spark), "observation_id"
        ),
    ),
    "clean_observations": (
        feed.start_cleaner,
        "api_messages",
        lambda spark, path: codec.from_messages(FolderTopic(path).read(spark)),
    ),
    "heat_alerts": (
        alerts.HEAT.start,
        "feed_messages",
        lambda spark, path: spark.read.parquet(path),
    ),
    "feed_archive": (
        feed.start_archive,
        "feed_messages",
        lambda spark, path: spark.read.parquet(path),
    ),
}

# These jobs depend on arrival order. All others accept rows in any order.
ORDER_DEPENDENT_JOBS = {"first_arrivals", "silences"}


def split_into_batches(data_dir, table_name, in_order=False):
    """Split a table's rows into batches of widely varying size, starting with an empty one."""
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    random.Random(0).shuffle(rows)
    if in_order:
        rows.sort(key=lambda row: (row["received_at"], row["observation_id"]))
    third = len(rows) // 3
    return [[], rows[:third], rows[third : third + 2], rows[third + 2 : -9], rows[-9:]]


def deliver_with_crashes(stream, batches):
    for i, batch in enumerate(batches):
        stream.deliver(batch)
        if i % 2:
            stream.repeat_last_batch()
    stream.run()


def test_active_city_sketches_survive_restarts(spark, awkward_dir, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, windows.start_active_cities, OBSERVATION_SCHEMA
    )
    deliver_with_crashes(stream, split_into_batches(awkward_dir, "observations"))
    assert_same_table(
        windows.ACTIVE_CITIES.at(spark, stream.output).read(),
        queries.stream_approx_active_cities(spark, awkward_dir),
    )


def test_readings_above_baseline_are_written_exactly_once(spark, awkward_dir, tmp_path):
    baselines_path = str(tmp_path / "baselines")
    alerts.store_baselines(
        spark, table_path(awkward_dir, "daily_history"), baselines_path
    )

    def start_query(spark, source, *locations):
        return alerts.start_above_history(spark, source, baselines_path, *locations)

    stream = StreamHarness(spark, tmp_path, start_query, OBSERVATION_SCHEMA)
    deliver_with_crashes(stream, split_into_batches(awkward_dir, "observations"))
    expected = run_sql(awkward_dir, load_sql("streaming/above_history"))
    assert_same_table(spark.read.parquet(stream.output), expected)


def test_routes_every_api_response_to_clean_topic_or_quarantine(
    spark, awkward_dir, tmp_path
):
    clean, quarantine, checkpoint = (
        str(tmp_path / name) for name in ("ok", "bad", "checkpoint")
    )
    payloads_by_id = {}
    for batch in split_into_batches(awkward_dir, "api_messages"):
        source = add_parquet_file(tmp_path / "source", batch, MESSAGE_SCHEMA)
        payloads_by_id |= {row["message_id"]: row["payload"] for row in batch}
        streams = feed.start_quarantining_cleaner(
            spark, source, clean, quarantine, checkpoint
        )
        await_all(streams.values())
    quarantined = spark.read.parquet(quarantine).collect()
    published = FolderTopic(clean).read(spark).collect()
    assert sorted(row.message_id for row in quarantined + published) == sorted(
        payloads_by_id
    )
    assert all(row.payload == payloads_by_id[row.message_id] for row in quarantined)


def test_window_is_emitted_once_and_drops_late_messages_only_after_closing(
    spark, tmp_path
):
    runs = [
        ([(1, 10), (9, 20), (10, 40)], []),
        ([(5, 30), (20, 50)], [(at(10), 3, 20.0)]),
        ([(2, 999), (29, 70)], []),
        ([(11, 60), (45, 80)], [(at(10, 10), 2, 50.0), (at(10, 20), 2, 60.0)]),
        ([], []),
    ]
    stream = StreamHarness(
        spark, tmp_path, windows.start_window_averages, MESSAGE_SCHEMA
    )
    expected = []
    for i, (events, closed_windows) in enumerate(runs):
        payloads = [
            f'{{"timestamp": "{at(10, m).isoformat()}", "aqi": {aqi}}}'
            for m, aqi in events
        ]
        query = stream.deliver(make_message_rows(payloads), run_date=day(i))
        expected += [(*window, day(i)) for window in closed_windows]
        assert_same_rows(
            spark.read.parquet(stream.output).drop("window_end", "state"), expected
        )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_predicted_late_message_losses_match_restarted_job(spark, tmp_path):
    rng = random.Random(2)
    batches = [
        [
            {"received_at": at(h), "observed_at": at(h, -rng.randrange(120))}
            for _ in range(40)
        ]
        for h in range(3)
    ]
    stream = StreamHarness(
        spark, tmp_path, windows.start_window_averages, MESSAGE_SCHEMA
    )
    for rows in [*batches, [{"observed_at": at(99)}]]:
        payloads = [
            f'{{"timestamp": "{row["observed_at"].isoformat()}"}}' for row in rows
        ]
        stream.deliver(make_message_rows(payloads), delay="30 minutes")
    accepted_count = sum(
        row.messages for row in spark.read.parquet(stream.output).collect()
    )
    predicted = late_message_losses(
        make_df(spark, chain(*batches), OBSERVATION_SCHEMA), [30]
    ).first()
    assert 0 < predicted.dropped == predicted.messages - accepted_count


def test_predicted_late_message_losses_match_long_running_job(spark, tmp_path):
    rng = random.Random(3)
    batches = [
        [
            {"received_at": at(h), "observed_at": at(h, -rng.randrange(240))}
            for _ in range(40)
        ]
        for h in range(5)
    ]
    for i, rows in enumerate([*batches, [{"observed_at": at(99)}]]):
        payloads = [
            f'{{"timestamp": "{row["observed_at"].isoformat()}"}}' for row in rows
        ]
        pq.write_table(
            make_arrow_table(make_message_rows(payloads), MESSAGE_SCHEMA),
            tmp_path / f"{i}.parquet",
        )
        os.utime(tmp_path / f"{i}.parquet", (i, i))
    source = f"{tmp_path}/*.parquet?maxFilesPerTrigger=1"
    sink = str(tmp_path / "sink")
    query = windows.start_window_averages(
        spark, source, sink, f"{sink}-state", delay="30 minutes"
    )
    await_all([query])
    accepted_count = sum(row.messages for row in spark.read.parquet(sink).collect())

    predict = partial(
        late_message_losses,
        make_df(spark, chain(*batches), OBSERVATION_SCHEMA),
        [30],
        10,
        60,
    )
    restarted = predict().first()
    long_running = predict(keeps_running=True).first()
    assert (
        0
        < long_running.messages - accepted_count
        == long_running.dropped
        < restarted.dropped
    )


def test_logs_count_of_rows_dropped_by_watermark(spark, tmp_path, caplog):
    payloads = [
        '{"timestamp": "1969-01-01T00:00:00Z"}',
        '{"timestamp": "2025-01-01T00:00:00Z"}',
    ]
    stream = StreamHarness(
        spark, tmp_path, windows.start_window_averages, MESSAGE_SCHEMA
    )
    await_all([stream.deliver(make_message_rows(payloads))])
    assert "batch 0 dropped at least 1 late rows" in caplog.text


def test_missing_observation_file_raises_unless_ignored(spark, tmp_path):
    def run_stream(name, options):
        def delete_file_and_read(batch_df, _):
            next((tmp_path / name).iterdir()).unlink()
            batch_df.count()

        source = add_parquet_file(
            tmp_path / name, [make_observation(1)], OBSERVATION_SCHEMA
        )
        stream_df = read_observation_stream(spark, source + options)
        await_all(
            [
                for_each_batch(
                    stream_df, delete_file_and_read, f"{source}-checkpoint", None
                )
            ]
        )

    run_stream("tolerant", "?ignoreMissingFiles=true")
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        run_stream("strict", "")


def test_subscriber_skips_only_initial_backlog_and_preserves_text(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, feed.start_subscriber, MESSAGE_SCHEMA)
    stream.deliver(make_message_rows(["backlog"]))
    # The last payload is synthetic invalid UTF-8.
    stream.deliver(make_message_rows(["same", "same", "", None, b"a\xffb"], 1))
    stream.repeat_last_batch()
    stream.deliver(make_message_rows(["later"], 6))
    assert_same_rows(
        spark.read.parquet(stream.output).drop("received_at"),
        list(enumerate(["same", "same", "", None, "a\ufffdb", "later"], 1)),
    )


def test_subscriber_handles_empty_topic_and_expired_messages(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, feed.start_subscriber, MESSAGE_SCHEMA)
    (tmp_path / "source").mkdir()
    stream.run()
    stream.deliver(make_message_rows(["first"]))

    # Simulate a corrupt file that fails its batch and expires before the batch is retried.
    corrupt_file = tmp_path / "source" / "unread.parquet"
    corrupt_file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="unread.parquet"):
        stream.run()
    corrupt_file.unlink()
    stream.deliver(make_message_rows(["last"], 9))
    stream.run()
    output_df = spark.read.parquet(stream.output)
    assert_same_rows(output_df.select("message_text"), [("first",), ("last",)])


def make_observation(hours, **overrides):
    defaults = {"observation_id": 0, "state": "S", "city": "Town"}
    return {**defaults, "observed_at": at(hours), "received_at": at(hours), **overrides}


def assert_stream_steps(spark, folder, job_name, steps):
    """Process each step's rows and check the output, ignoring the state and city columns."""
    start_query, _, read_output = JOBS[job_name]
    stream = StreamHarness(spark, folder, start_query, OBSERVATION_SCHEMA)
    for rows, expected in steps:
        stream.deliver(rows)
        assert_same_rows(
            read_output(spark, stream.output).drop("state", "city"), expected
        )


def test_late_reading_before_midnight_retracts_next_day_spike(spark, tmp_path):
    steps = [
        (
            [make_observation(23.25, aqi=10), make_observation(24.25, aqi=30)],
            [(at(24.25), 30, at(23.25), 10, 20)],
        ),
        ([make_observation(23.75, aqi=20)], []),
        ([make_observation(24.25, aqi=31)], [(at(24.25), 31, at(23.75), 20, 11)]),
    ]
    assert_stream_steps(spark, tmp_path, "aqi_jumps", steps)


def test_recovers_from_crash_between_logging_readings_and_writing_spikes(
    spark, tmp_path, monkeypatch
):
    stream = StreamHarness(spark, tmp_path, spikes.start_aqi_jumps, OBSERVATION_SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patched.setattr(VersionedTable, "put", lambda *_: 1 / 0)
        stream.deliver([make_observation(1, aqi=1), make_observation(2, aqi=50)])
    assert_stream_steps(
        spark, tmp_path, "aqi_jumps", [([], [(at(2), 50, at(1), 1, 49)])]
    )


def test_unmatched_wind_alert_is_replaced_by_matches_across_days(spark, tmp_path):
    wind = (at(23), 20.0)
    steps = [
        (
            [
                make_observation(23, wind_speed=20.0),
                make_observation(26.01, humidity=1),
            ],
            [(*wind, None, None)],
        ),
        ([make_observation(26, humidity=9)], [(*wind, at(26), 9)]),
        ([make_observation(20, humidity=5)], [(*wind, at(26), 9), (*wind, at(20), 5)]),
    ]
    assert_stream_steps(spark, tmp_path, "fire_weather", steps)


def test_late_row_merges_hot_spells_across_days(spark, tmp_path):
    separate_spells = [(at(22.5), at(22.5), 1, 31), (at(25.5), at(25.5), 1, 35)]
    steps = [
        (
            [
                make_observation(22.5, temperature=31),
                make_observation(25.5, temperature=35),
            ],
            separate_spells,
        ),
        ([make_observation(24, temperature=30)], separate_spells),
        ([make_observation(24, temperature=32)] * 2, [(at(22.5), at(25.5), 4, 35)]),
    ]
    assert_stream_steps(spark, tmp_path, "hot_spells", steps)


@pytest.mark.parametrize("year", [1, 999, 1582, 9999])
def test_stream_handles_extreme_event_times(spark, tmp_path, year):
    first, second = (at(hours).replace(year=year, month=10, day=10) for hours in (1, 2))
    steps = [
        (
            [make_observation(0, observed_at=first, temperature=31)],
            [(first, first, 1, 31)],
        ),
        (
            [make_observation(1, observed_at=second, temperature=31)],
            [(first, second, 2, 31)],
        ),
    ]
    assert_stream_steps(spark, tmp_path, "hot_spells", steps)


def test_silence_is_recorded_on_detection_and_closed_when_city_resumes(spark, tmp_path):
    steps = [
        ([make_observation(0), make_observation(3, city=None)], []),
        ([make_observation(4, city=None)], [(at(0), None, 4 * 3600)]),
        ([make_observation(30, city=None)], [(at(0), None, 30 * 3600)]),
        ([make_observation(31)], [(at(0), at(31), 31 * 3600)]),
    ]
    assert_stream_steps(spark, tmp_path, "silences", steps)


def test_out_of_order_observation_retracts_silence(spark, tmp_path):
    steps = [
        (
            [make_observation(0), make_observation(3.25, city="Other")],
            [(at(0), None, 11_700)],
        ),
        ([make_observation(2.75)], []),
    ]
    assert_stream_steps(spark, tmp_path, "silences", steps)


def test_late_rows_update_leaderboard_membership(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(readings.start_leaderboards, count=2),
        OBSERVATION_SCHEMA,
    )
    steps = [
        ({"A": 90, "B": 80, "C": 70, "D": 10}, [(1, "A", 90.0), (2, "B", 80.0)]),
        ({"A": 0}, [(1, "B", 80.0), (2, "C", 70.0)]),
        ({"D": 140}, [(1, "B", 80.0), (2, "D", 75.0)]),
    ]
    for aqi_by_city, expected in steps:
        stream.deliver(
            [
                make_observation(1, city=city, aqi=aqi)
                for city, aqi in aqi_by_city.items()
            ]
        )
        stream.repeat_last_batch()
        output_df = readings.LEADERBOARDS.at(spark, stream.output).read()
        assert_same_rows(output_df.select("rank", "city", "avg_aqi"), expected)


def test_watermark_evicts_old_window_state_and_drops_late_rows(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, windows.start_sliding_aqi, OBSERVATION_SCHEMA
    )
    for hours in (0, 48, 49, 0):
        query = stream.deliver([make_observation(hours, aqi=1)], lateness="1 day")
    output_df = windows.SLIDING_AQI.at(spark, stream.output).read()
    assert_same_rows(output_df.groupBy("messages").count(), [(1, 18)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 12


def test_alert_threshold_is_configurable(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, alerts.HEAT.start, MESSAGE_SCHEMA)
    stream.deliver(
        make_message_rows(f'{{"temperature": {t}}}' for t in (-1, 0, 1)), threshold=0
    )
    output_df = spark.read.parquet(stream.output)
    assert output_df.columns == FEED_RECORD_SCHEMA.names
    assert_same_rows(output_df.select("temperature"), [(1,)])
