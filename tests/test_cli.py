"""Tests for the command-line interface."""

import inspect
from datetime import UTC, datetime
from pathlib import Path

import pytest

from plumeline import cli
from plumeline.catalog import all_queries
from plumeline.reports import history
from plumeline.reports.publishing import Report
from plumeline.schemas import SITE_KEY
from plumeline.sources.datasets import read_history, read_table, table_path
from plumeline.sqltext import load_sql
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def run(spark, given_dir, tmp_path):
    """Return a CLI runner that expands `@name` to an input table path and `+name` to a temp path."""

    def resolve_arg(arg):
        paths_by_prefix = {
            "@": table_path(given_dir, arg[1:]),
            "+": str(tmp_path / arg[1:]),
        }
        return paths_by_prefix.get(arg[0], arg)

    return lambda command_line: cli.main(
        [resolve_arg(arg) for arg in command_line.split()]
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_required_parameter_is_an_option(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    command = cli.COMMANDS[name]
    function = command.publish if isinstance(command, Report) else command
    for parameter in inspect.signature(function).parameters.values():
        if parameter.default is parameter.empty and parameter.name not in (
            "spark",
            "options",
        ):
            assert f"--{parameter.name.replace('_', '-')} " in usage


def test_options_are_converted_to_parameter_types():
    def parse_args(command_line):
        return cli.build_parser().parse_args(
            f"{command_line} --source a --output b".split()
        )

    assert parse_args("winter-combined-aqi --start 12 1").start == [12, 1]
    assert parse_args("classify-pollutant --start 2025-07-02").start == datetime(
        2025, 7, 2, tzinfo=UTC
    )


def test_report_command_applies_options(spark, given_dir, tmp_path, run, capsys):
    run(
        f"top-cities --source @daily_history --output +out --count 2 --site-key {' '.join(SITE_KEY)}"
    )
    expected = history.top_cities(
        read_history(spark, given_dir), count=2, site_key=SITE_KEY
    )
    assert_same_table(spark.read.parquet(str(tmp_path / "out")), expected)
    assert expected.first().city in capsys.readouterr().out


def test_analysis_command_accepts_two_input_tables(
    spark, given_dir, tmp_path, run, capsys
):
    inputs = "--locations @poll_locations --observations @observations"
    run(f"location-coverage {inputs} --output +out --show 0")
    expected = run_sql(given_dir, load_sql("quality/location_coverage"))
    assert_same_table(spark.read.parquet(str(tmp_path / "out")), expected)
    assert capsys.readouterr().out == ""


def test_every_query_and_command_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    names = {*all_queries(), *cli.COMMANDS} - {"query"}
    assert [name for name in names if f"`{name}`" not in docs_text] == []
