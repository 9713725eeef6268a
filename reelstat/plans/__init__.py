"""Analytical queries over the movie-ratings tables, as DataFrame functions.

Each function takes input DataFrames and returns a lazy DataFrame; nothing
runs until the caller writes or collects it. Several queries have a DuckDB
SQL statement of the same result in a ``.sql`` file beside this package's
modules; the test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The SQL text stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
