"""Changes to stored datasets: erased users and late deliveries. All rows are made up for these tests."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from reelstat.pipelines import jobs
from reelstat.pipelines.compare import row_differences
from reelstat.pipelines.erasure import UserErasure
from reelstat.pipelines.monthly import MonthlyRatings
from reelstat.sources.tables import TABLE_SCHEMAS

MOVIES = [(1, "A (1999)", "x"), (2, "B (2000)", "y"), (3, "C (2001)", None), (3, "C (2001)", None), (None, "D", "x")]
USERS = [(1, "F", 30, 1, "01234"), (2, "M", 20, 2, "2"), (2, "M", 20, 2, "2"), (3, "F", 9, 1, None)]
JANUARY, MARCH, MAY = 1_704_100_000, 1_709_300_000, 1_714_600_000
RATINGS = [(1, 1, 5, JANUARY), (1, 2, 3, JANUARY), (2, 1, 1, MARCH), (2, 1, 1, MARCH), (2, 3, 4, MARCH), (3, 2, 3, MAY),
           (None, 1, 2, MAY), (2, None, 5, None), (1, 9, 5, JANUARY), (2, 2, None, MARCH)]


class Stop(RuntimeError):
    pass


def _stop_at(step):
    def hook(done):
        if done == step:
            raise Stop()
    return hook


def _table(spark, rows, name):
    if name == "ratings":
        rows = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT")
        return rows.withColumn("received_at", F.timestamp_seconds(F.coalesce("rated_at", F.lit(MAY))))
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def _publish(spark, root, ratings, users=USERS):
    tables = [_table(spark, rows, name) for rows, name in ((MOVIES, "movies"), (ratings, "ratings"), (users, "users"))]
    jobs.publish_ratings_datasets(spark, *tables, root)


def _contents(spark, root):
    return {name: sorted(map(repr, spark.read.parquet(f"{root}/df_parquet/{name}").collect()))
            for name, fmt in jobs.RATINGS_JOB_OUTPUTS if fmt == "parquet"}


@pytest.mark.parametrize("step", [None, "staged", "published"])
def test_erased_users_leave_what_the_job_gives_without_them(spark, scratch, step):
    _publish(spark, f"{scratch}/a", RATINGS)
    _publish(spark, f"{scratch}/b", [r for r in RATINGS if r[0] != 2], [u for u in USERS if u[0] != 2])
    before, want = _contents(spark, f"{scratch}/a"), _contents(spark, f"{scratch}/b")
    gone = spark.createDataFrame([(2,), (None,), (77,), (2,)], "user_id BIGINT")
    erasure = UserErasure(spark, f"{scratch}/a")
    if step:
        with pytest.raises(Stop):
            erasure.erase(gone, _stop_at(step))
        assert _contents(spark, f"{scratch}/a") == (want if step == "published" else before)
        assert UserErasure(spark, f"{scratch}/a").resume()
    report = {(r.dataset, r.format): tuple(r)[2:] for r in erasure.erase(gone).collect()}
    assert _contents(spark, f"{scratch}/a") == want
    if step is None:
        assert report["ori_ratings", "parquet"] == (10, 5, 0) and report["ori_users", "parquet"] == (4, 2, 0)
        assert report["movies_stats", "parquet"] == (5, 5, 3) and report["ori_movies", "csv"] == (5, 5, 0)
    files = sorted(glob.glob(f"{scratch}/a/df_parquet/*/part-*"))
    assert all(r.rows_before == r.rows_after and not r.rows_changed for r in erasure.erase(gone).collect())
    assert sorted(glob.glob(f"{scratch}/a/df_parquet/*/part-*")) == files
    assert not [f for name in ("ori_ratings", "ori_users", "user_top_movies")
                for f in spark.read.parquet(f"{erasure.changes.staged}/{name}").take(1)]


@pytest.mark.parametrize("step", [None, "written", "staged", "published"])
def test_delivery_rewrites_only_its_months(spark, scratch, step):
    stored = MonthlyRatings(spark, scratch)
    stored.store(_table(spark, [r for r in RATINGS if r[3] in (JANUARY, MARCH)], "ratings"))
    assert {r.state for r in stored.months().collect()} == {"unchanged"}
    january = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/ratings/rated_year=2024/rated_month=01/*")}
    late = _table(spark, [(5, 5, 5, MARCH), (5, 5, 5, MARCH)] + [r for r in RATINGS if r[3] not in (JANUARY, MARCH)], "ratings")
    if step:
        with pytest.raises(Stop):
            stored.add(late, "it's late", _stop_at(step))
    assert stored.add(late, "it's late") == (step in (None, "written"))
    assert not stored.add(late, "it's late")
    assert sorted(map(tuple, stored.months().collect()), key=repr) == sorted([
        (2024, "01", 3, 0, "unchanged"), (2024, "03", 6, 2, "extended"), (2024, "05", 2, 2, "new"), (None, None, 1, 1, "new")], key=repr)
    assert january and all(os.stat(f).st_mtime_ns == t for f, t in january.items())
    rows = [tuple(r)[:4] for r in stored.table().collect()]
    assert sorted(rows, key=repr) == sorted(RATINGS + [(5, 5, 5, MARCH)] * 2, key=repr)
    assert stored.add(late.limit(0), "nothing") and stored.table().count() == 12


def test_row_differences_count_copies(spark):
    kind = "a int, b string, c double"
    one = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, 0.1), (3, "y ", 1.0)], kind)
    other = spark.createDataFrame([(1, "x", None)] * 3 + [(2, None, 0.1), (3, "y", 1.0)], kind)
    got = {(tuple(r.row), r.removed, r.added) for r in row_differences(one, other.select("a", "b", "c")).collect()}
    assert got == {((1, "x", None), 0, 1), ((3, "y ", 1.0), 1, 0), ((3, "y", 1.0), 0, 1)}
    assert row_differences(one, one).count() == 0
