"""Run all standard reports as one job that resumes from the first unfinished report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.errors import ReportFailedError
from plumeline.functions.numbers import count_true
from plumeline.operators.relational import create_local_df, union_all
from plumeline.reports.publishing import REPORTS, Report
from plumeline.schemas import DAILY_SCHEMA
from plumeline.sources.paths import StoragePath
from plumeline.sources.stores import Store

_RUN_FINISHED_MARKER = "all-finished"

logger = logging.getLogger(__name__)


def run_reports(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    names: Sequence[str] = (),
) -> DataFrame:
    """Publish the named reports (default: all), each to its own folder or collection.

    Fails fast with a `ReportFailedError` naming the report. Finished reports get a marker file
    under `progress` and are skipped on retry; once a run completes, the next call starts a new
    one. Returns the row count and null count of each stored result.
    """
    if unknown := set(names) - {report.name for report in REPORTS}:
        raise ValueError(f"there is no report named {', '.join(sorted(unknown))}")
    run_dir = _resolve_run_folder(StoragePath(spark, progress))
    finished_reports = run_dir.names()
    summaries = []
    for report_no, report in enumerate(REPORTS, start=1):
        if names and report.name not in names:
            continue
        store = Store.at(output).child(report.name)
        if report.name in finished_reports:
            logger.info("%s is finished already", report.name)
            report_df = store.read(spark, _infer_result_schema(spark, report))
        else:
            try:
                report_df = report.publish(spark, source, store)
            except Exception as error:
                raise ReportFailedError(report.name) from error
            (run_dir / report.name).touch()
            logger.info("published %s", report.name)
        summaries.append(_summarize_report(report_df, report.name, report_no))
    (run_dir / _RUN_FINISHED_MARKER).touch()
    return union_all(summaries)


def _resolve_run_folder(progress: StoragePath) -> StoragePath:
    """Return the latest run's folder if that run is unfinished, otherwise the next run's."""
    last_run = max(
        (int(name) for name in progress.names() if name.isdigit()), default=1
    )
    is_finished = (progress / str(last_run) / _RUN_FINISHED_MARKER).exists()
    return progress / str(last_run + 1 if is_finished else last_run)


def _infer_result_schema(spark: SparkSession, report: Report) -> StructType:
    return report.build(create_local_df(spark, [], DAILY_SCHEMA)).schema


def _summarize_report(report_df: DataFrame, name: str, report_no: int) -> DataFrame:
    nulls_per_row = count_true(map(F.isnull, report_df.columns))
    return report_df.agg(
        F.lit(name).alias("report"),
        F.lit(report_no).alias("report_no"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(nulls_per_row), F.lit(0)).alias("null_cells"),
    )
