"""Physical plans keep the properties the queries rely on at scale."""

import contextlib
import io
import re

import pytest

from reelstat import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.01"


def final_plan(df) -> str:
    """The formatted physical plan as planned without run-time re-planning,
    attribute ids removed."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    return re.sub(r"#\d+L?", "", out.getvalue())


def test_statistics_aggregate_before_the_shuffle_and_prune_columns(spark, root):
    plan = final_plan(queries.movie_rating_stats(spark, root))
    assert "partial_min(rating" in plan and "partial_avg(rating" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in plan


def test_rating_stats_per_row_use_no_window_over_movies(spark, root):
    plan = final_plan(queries.window_rating_stats(spark, root))
    assert "Window " not in plan and "Join" in plan


def test_per_user_limits_are_partial_and_final(spark, root):
    for name in ("user_top3_movies", "user_top_k_movies", "first_rating_per_user"):
        plan = final_plan(getattr(queries, name)(spark, root))
        assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan, name


def test_timeline_shuffles_raw_rows_once_by_user_and_hour(spark, root):
    plan = final_plan(queries.user_rating_gaps(spark, root))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(user_id" in plan and "_bucket" in plan


def test_bayesian_average_scans_ratings_once(spark, root):
    plan = final_plan(queries.bayesian_average_rating(spark, root))
    assert "ReusedExchange" in plan


def test_month_read_prunes_partitions(spark):
    import tempfile
    from reelstat.pipelines import datasets
    from reelstat.sources.tables import Tables
    path = tempfile.mkdtemp(prefix="reelstat-plan-") + "/by_month"
    datasets.write_ratings_by_month(spark, Tables(spark, f"{data_dir()}/sf0.001").ratings, path)
    plan = final_plan(datasets.read_rating_month(spark, path, 2023, "07"))
    assert "PartitionFilters: [isnotnull(rated_year" in plan
    assert "(rated_month = 07)" in plan


def test_median_reduces_to_value_histograms(spark, root):
    plan = final_plan(queries.exact_median_rating_per_movie(spark, root))
    assert "partial_count(1)" in plan and "percentile" not in plan.lower()


def test_sessions_scan_and_shuffle_the_ratings_once(spark, root):
    plan = final_plan(queries.user_sessions(spark, root))
    assert "ReusedExchange" in plan and plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("ReadSchema") == 1


def test_daily_counts_are_fanned_out_after_the_shuffle(spark):
    # Shuffled by window and movie, each count would travel seven times.
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        queries.sliding_trending_movies(spark, f"{data_dir()}/sf0.001").explain()
    assert not re.search(r"hashpartitioning\(window_start#\w+, movie_id#", text.getvalue())
