"""The ratings warehouse and the anonymous release. All people and ratings are made up for these tests."""

import datetime as dt

import pytest

from reelstat.pipelines.release import publish_anonymous_ratings
from reelstat.pipelines.warehouse import RatingWarehouse
from reelstat.sources.tables import TABLE_SCHEMAS

NOON = dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc)
NEW_YEAR = 1609459200  # 2021-01-01 UTC


def _tables(spark, movies, ratings, users):
    make = lambda rows, name: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return make(movies, "movies"), make([(*r, NOON) for r in ratings], "ratings"), make(users, "users")


@pytest.fixture()
def inputs(spark):
    return _tables(
        spark,
        [(5, "B (2001)", "x"), (5, "A (1999)", None), (5, "A (1999)", "y"), (5, None, "a"), (-1, "C", None), (None, "D (2005)", None)],
        [(1, 5, 4, NEW_YEAR), (1, 5, 4, NEW_YEAR), (1, -1, 9, NEW_YEAR - 1), (2, 77, None, NEW_YEAR), (None, None, 2, None), (0, 5, 1, -1)],
        [(1, " f ", 30, 1, "12345"), (1, " f ", 30, 1, "12345"), (0, "x", 200, 1, None)])


def test_every_fact_has_one_row_in_each_dimension(spark, scratch, inputs):
    warehouse = RatingWarehouse(spark, scratch)
    warehouse.load(*inputs)
    facts = warehouse.table("facts")
    assert facts.count() == 6
    for name, key in (("movies", "movie_key"), ("users", "user_key"), ("dates", "date_key")):
        members = warehouse.table(name)
        assert members.select(key).distinct().count() == members.count()
        assert facts.join(members, key).count() == 6
    assert [tuple(r) for r in warehouse.table("movies").orderBy("movie_key").collect()] == [
        (0, None, None, None, None), (1, -1, "C", None, None), (2, 5, "A (1999)", "y", 1999)]
    assert {r.date_key for r in warehouse.table("dates").collect()} == {0, 20210101, 20201231, 19691231}


def test_report_adds_up_and_a_rerun_changes_nothing(spark, scratch, inputs):
    warehouse = RatingWarehouse(spark, scratch)
    want = {(2021, 1999, "F", 2, 4.0), (2020, None, "F", 1, 9.0), (2021, None, None, 1, None),
            (None, None, None, 1, 2.0), (1969, 1999, None, 1, 1.0)}
    for _ in range(2):
        warehouse.load(*inputs)
        assert {tuple(r) for r in warehouse.volume_report().collect()} == want


def test_warehouse_of_empty_tables(spark, scratch, inputs):
    warehouse = RatingWarehouse(spark, scratch)
    warehouse.load(*[table.limit(0) for table in inputs])
    assert warehouse.volume_report().count() == 0
    assert warehouse.table("movies").count() == 1


def test_areas_get_coarser_until_a_group_is_large_enough(spark, scratch):
    zips = ["12345"] * 5 + ["12999", "12999", "12888", "12777", "12666"] + ["19000"] * 2 + [None, "x", "90000"]
    users = [(1000003 + i, "F", 34, 1, code) for i, code in enumerate(zips)] + [(2000001, "M", 34, 1, "12345")]
    ratings = [(user, 5, 3, NEW_YEAR) for user, *_ in users] + [(1000003, None, None, None), (None, 5, 3, NEW_YEAR), (42, 5, 3, NEW_YEAR)]
    _, ratings, register = _tables(spark, [], ratings, users + users[:3])
    found = publish_anonymous_ratings(spark, register, ratings, scratch)
    # 123 is large enough alone, as is 12 without it; all others need the whole country.
    assert {tuple(r) for r in found.collect()} == {("F", 30, "123", 5, 6), ("F", 30, "12", 5, 5), ("F", 30, None, 5, 5)}


def test_released_tables_share_new_ids_and_hold_no_old_ones(spark, scratch):
    users = [(1000003 + i, "F", 34, 1, "12345") for i in range(6)] + [(2000001, "M", 34, 1, "12345")]
    _, ratings, register = _tables(spark, [], [(user, 5, 3, NEW_YEAR) for user, *_ in users], users)
    publish_anonymous_ratings(spark, register, ratings, f"{scratch}/a")
    publish_anonymous_ratings(spark, register, ratings, f"{scratch}/b")
    people, rated, again = (spark.read.parquet(f"{scratch}/{name}") for name in ("a/users", "a/ratings", "b/users"))
    ids = {r.user for r in people.collect()}
    assert len(ids) == 6 and ids == {r.user for r in rated.collect()}
    assert not ids & {r.user for r in again.collect()}
    said = str(people.collect() + rated.collect())
    assert not any(str(user) in said for user, *_ in users)
    assert people.columns == ["user", "gender", "age_band", "area"]
    assert rated.columns == ["user", "movie_id", "rating", "rated_month"]
