"""Compare results against DuckDB, ignoring row order and allowing floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    # Parquet statistics exclude NaN, so optimizations based on them can mishandle NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with open_tables(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors don't reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
