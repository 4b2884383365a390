"""Tests that partitioned writes send rows directly to files without buffering them for a sort."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from plumeline.cleaning.deliveries import yearly_table
from plumeline.schemas import DAILY_SCHEMA
from plumeline.sources.datasets import read_clean
from tests.builders import add_parquet_file, make_daily_rows
from tests.compare import assert_same_table

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_mixed_year_input(spark, folder, num_years):
    """Write a single file with interleaved years and null dates, and read it back."""
    dates = [None, *(date(2020 - offset, 1, 1) for offset in range(num_years))] * 3
    return read_clean(
        spark,
        add_parquet_file(
            folder, make_daily_rows({"date_local": d} for d in dates), DAILY_SCHEMA
        ),
    )


def measure_execution_memory(spark, write_fn):
    """Run `write_fn()` and return the highest peak execution memory of its stages, in bytes."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        write_fn()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return max(
        jvm_sc.statusStore().lastStageAttempt(s).peakExecutionMemory()
        for s in stage_ids
    )


def test_yearly_table_avoids_sort_in_all_write_modes(spark, tmp_path):
    df = make_mixed_year_input(spark, tmp_path / "clean", 3)
    table = yearly_table(spark, str(tmp_path / "by-year"))
    for _ in range(2):
        assert measure_execution_memory(spark, lambda: table.replace(df)) == 0
    assert (
        measure_execution_memory(
            spark, lambda: table.replace_partitions(df, {2019, 2020, None})
        )
        == 0
    )
    assert measure_execution_memory(spark, lambda: table.append(df)) == 0
    assert_same_table(table.read(), df.union(df))


def test_writes_all_rows_when_partitions_exceed_max_concurrent_writers(spark, tmp_path):
    df = make_mixed_year_input(spark, tmp_path / "clean", 70)
    table = yearly_table(spark, str(tmp_path / "by-year"))
    table.replace(df)
    assert_same_table(table.read(), df)
    assert_same_table(table.read({1951}), df.filter(F.year("date_local") == 1951))
    assert len(list(tmp_path.glob("by-year/year=*/*.parquet"))) == 71


@pytest.mark.parametrize("chosen", [None, "0", "3"])
def test_write_preserves_session_config(spark, tmp_path, configure, chosen):
    if chosen is not None:
        configure({MAX_CONCURRENT_WRITERS_KEY: chosen})
    df = make_mixed_year_input(spark, tmp_path / "clean", 1)
    table = yearly_table(spark, str(tmp_path / "by-year"))
    table.replace(df)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == chosen
    with pytest.raises(Exception, match="lost executor"):
        table.append(
            df.withColumn("city", F.raise_error(F.lit("lost executor")).cast("string"))
        )
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == chosen
