"""Tests for landing files from a drop folder."""

import hashlib

import pytest

from plumeline.sources import landing
from plumeline.sources.listing import open_subtree_filesystem
from tests.builders import write_files
from tests.compare import assert_same_rows, collect_rows


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def land(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("drop", "raw", "log")]
    return lambda **options: landing.land_files(spark, *folders, **options)


def get_outcomes_by_file(log_df):
    return dict(log_df.select("file_path", "outcome").collect())


def snapshot_files(folder):
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {
        str(f.relative_to(folder)): (f.read_bytes(), f.stat().st_mtime_ns)
        for f in files
    }


def test_lands_earliest_file_per_name_unchanged(land, tmp_path):
    drop_dir = tmp_path / "drop"
    write_files(
        drop_dir,
        {"z/a.csv": "first é\r\n", "b/t.csv": "", "_u.csv": "u", "A.csv": "A"},
        100,
    )
    write_files(
        drop_dir, {"c/t.csv": "tie", ".h.csv": "x", "n.txt": "x", "a.csv.tmp": "x"}, 100
    )
    write_files(drop_dir, {"a.csv": "first é\r\n"}, 200)
    before = snapshot_files(drop_dir)

    def make_landed_row(path):
        name = path.split("/")[-1]
        content = before[path][0]
        return path, name, "landed", len(content), hashlib.sha256(content).hexdigest()

    landed_paths = ["z/a.csv", "b/t.csv", "_u.csv", "A.csv"]
    assert_same_rows(
        land(),
        [
            *map(make_landed_row, landed_paths),
            ("a.csv", "a.csv", "conflict", None, None),
            ("c/t.csv", "t.csv", "conflict", None, None),
            *(
                (name, name, "skipped", None, None)
                for name in (".h.csv", "n.txt", "a.csv.tmp")
            ),
        ],
    )
    raw_contents = {
        name: content for name, (content, _) in snapshot_files(tmp_path / "raw").items()
    }
    assert raw_contents == {
        path.split("/")[-1]: before[path][0] for path in landed_paths
    }
    assert snapshot_files(drop_dir) == before


def test_reruns_do_not_land_the_same_file_name_twice(land, tmp_path):
    write_files(tmp_path / "drop", {"a.csv": "one"}, 100)
    log_rows = collect_rows(land())
    raw_snapshot = snapshot_files(tmp_path / "raw")
    assert_same_rows(land(), log_rows)
    assert snapshot_files(tmp_path / "raw") == raw_snapshot

    write_files(
        tmp_path / "drop", {"a.csv": "edited", "older/a.csv": "two", "b.csv": "new"}, 50
    )
    assert get_outcomes_by_file(land()) == {
        "a.csv": "landed",
        "older/a.csv": "conflict",
        "b.csv": "landed",
    }
    assert snapshot_files(tmp_path / "raw")["a.csv"] == raw_snapshot["a.csv"]


def test_interrupted_run_resumes_after_last_completed_batch(
    spark, land, tmp_path, monkeypatch
):
    write_files(tmp_path / "drop", {f"{i}.csv": str(i) for i in range(6)})
    original_batches = landing._batches

    def crash_after_first_batch(files, size):
        yield next(original_batches(files, size))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(landing, "_batches", crash_after_first_batch)
        land(files_per_batch=2)
    assert set(snapshot_files(tmp_path / "raw")) == {"0.csv", "1.csv"}

    # Simulate an unlogged copy, a different file at a reserved name, and a deleted source file.
    write_files(tmp_path / "raw", {"2.csv": "2", "3.csv": "someone else's"})
    (tmp_path / "drop" / "4.csv").unlink()
    before = snapshot_files(tmp_path / "raw")
    assert get_outcomes_by_file(land(files_per_batch=2)) == {
        **dict.fromkeys(["0.csv", "1.csv", "2.csv", "5.csv"], "landed"),
        "3.csv": "conflict",
        "4.csv": "pending",
    }
    assert before.items() < snapshot_files(tmp_path / "raw").items()


def test_file_below_min_age_is_deferred_to_a_later_run(land, tmp_path):
    write_files(tmp_path / "drop", {"old.csv": "done"}, 100)
    write_files(tmp_path / "drop", {"new.csv": "half"})
    assert get_outcomes_by_file(land(min_age_seconds=3600)) == {"old.csv": "landed"}
    assert get_outcomes_by_file(land()) == {"old.csv": "landed", "new.csv": "landed"}


def test_partial_copy_is_hidden_and_removed_on_failure(tmp_path, monkeypatch):
    def fail_halfway(files, path, copy_to):
        copy_to.write(b"half")
        assert [name[0] for name in snapshot_files(tmp_path)] == ["."]
        raise SimulatedCrash

    monkeypatch.setattr(landing, "_digest", fail_halfway)
    filesystem = open_subtree_filesystem(tmp_path.as_uri())
    with pytest.raises(SimulatedCrash):
        landing._copy_file(filesystem, "elsewhere/a.csv", filesystem, "a.csv")
    assert snapshot_files(tmp_path) == {}
