"""Each query with a DuckDB statement of its result returns the same rows as DuckDB
running that statement over the same tables."""

import pytest

from reelstat import queries
from reelstat.plans import duckdb_sql, duckdb_sql_names
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

NAMES = duckdb_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_statement(spark, name, folder):
    root = f"{data_dir()}/{folder}"
    cols, rows = duckdb_rows(root, duckdb_sql(name))
    result = getattr(queries, name)(spark, root)
    assert_same_rows(result, cols, rows)
