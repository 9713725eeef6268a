"""Calendar-based queries give UTC results whatever the session time zone."""

import pytest

from reelstat import queries
from reelstat.plans import duckdb_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["monthly_rating_activity", "sliding_trending_movies",
                                  "write_ratings_partitioned", "streaming_hourly_counts",
                                  "stats_incremental_upsert"])
def test_results_ignore_session_time_zone(spark, name):
    root = f"{data_dir()}/sf0.01"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        cols, rows = duckdb_rows(root, duckdb_sql(name))
        assert_same_rows(getattr(queries, name)(spark, root), cols, rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
