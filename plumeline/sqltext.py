"""Loader for the DuckDB SQL reference implementations of the queries.

The SQL files are independent definitions to test against; no job runs them. DuckDB sorts nulls
last in both directions and NaN after all numbers, which matches this library's sort order.
"""

import re
from collections.abc import Sequence
from importlib.resources import files


def load_sql(name: str, packages: Sequence[str] = ("plumeline",)) -> str:
    """The statement `<subpackage>/<file name>`, such as `reports/top_cities`.

    It is looked for in the packages `roots`. A `${name}` in it becomes that statement, as a
    subquery.
    """
    subpackage, statement = name.split("/")
    for package in packages:
        sql_file = files(package) / subpackage / "sql" / f"{statement}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+/\w+)\}", lambda m: f"(\n{load_sql(m[1], packages)})", sql
            )
    raise FileNotFoundError(f"there is no statement {name}")
