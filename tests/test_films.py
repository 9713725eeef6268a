"""Films under several ids, catalogue versions, landed files and retention. All rows are made up for these tests."""

import random

import pytest

from reelstat.operators.groups import connected_ids
from reelstat.plans import activity, films
from reelstat.sources import landing
from reelstat.sources.tables import TABLE_SCHEMAS


def _groups(rows):
    group = {}
    find = lambda x: x if group.setdefault(x, x) == x else find(group[x])
    first = {}
    for i, key in rows:
        a, b = sorted((find(i), find(first.setdefault(key, i))))
        group[b] = a
    return {i: find(i) for i, _ in rows}


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "random", "hub"])
def test_connected_ids_equal_a_search(spark, shape):
    pick = random.Random(9)
    ids = list(range(80))
    if "shuffled" in shape:
        pick.shuffle(ids)
    rows = [(i, f"k{n}") for a, i in enumerate(ids) for n in (a, a + 1)]
    if shape == "random":
        rows = [(pick.randrange(200), f"k{pick.randrange(150)}") for _ in range(220)]
    if shape == "hub":
        rows = [(i, "all") for i in range(300)] + [(i, f"k{i // 2}") for i in range(299, 400)]
    frame = spark.createDataFrame([*rows, rows[0], (None, "k1"), (500, None), (501, "own")], "id long, key string")
    want = _groups(rows)
    got = {r.id: r.group_id for r in connected_ids(frame, "id", ["key"]).collect()}
    assert all(want[i] == g for i, g in got.items())
    assert all(i in got for i, g in want.items() if g != i)
    assert connected_ids(frame.limit(0), "id", ["key"]).count() == 0


def test_films_join_over_chains_of_titles(spark):
    movies = [(7, "The Wall (1999)", "x"), (7, '"Wall",  THE (1999)  ', "x"), (3, "wall, the (1999)", None), (3, "Mur (1999)", "y"),
              (5, "Mur (1999)", "y"), (8, "Mur (2000)", "y"), (9, "Mur", "y"), (10, "Mur", "y"), (None, "Mur (1999)", "y"),
              (11, "Café (2001)", "z"), (12, "Café (2001)", "z"), (13, " (2001)", "z"), (14, " (2001)", "z"), (15, None, None)]
    ratings = [(7, 5), (3, 2), (3, None), (5, 2), (8, 1), (99, 3), (None, 4), (12, 9)]
    got = films.film_stats_across_ids(spark.createDataFrame(movies, TABLE_SCHEMAS["movies"]),
                                      spark.createDataFrame(ratings, "movie_id long, rating int"))
    assert {tuple(r) for r in got.collect()} == {
        (7, 3, 3, 3, 3.0), (3, 3, 3, 3, 3.0), (5, 3, 3, 3, 3.0), (8, 8, 1, 1, 1.0), (9, 9, 1, 0, None), (10, 10, 1, 0, None),
        (11, 11, 2, 1, 9.0), (12, 11, 2, 1, 9.0), (13, 13, 1, 0, None), (14, 14, 1, 0, None), (15, 15, 1, 0, None)}


LANDED = [  # the second landing of b repeats old values, the third file returns to them
    (10, "movies_b.dat", 1, "1::New::x\r"), (11, "movies_b.dat", 2, "1::New::x"), (12, "movies_b.dat", 4, "2::::"),
    (13, "movies_a.dat", 1, "1::Old::x"), (14, "movies_a.dat", 2, "z1::Bad::x"), (15, "movies_b.dat", 1, "1::Other::x"),
    (16, "movies_c.dat", 1, "1::Old::x"), (17, "movies_c.dat", 2, "2"), (18, "movies_c.dat", 3, "1::Old::y::more"), (19, "movies_c.dat", 4, ""),
    (20, "names_1.csv", 1, "ID, Name, Country, Timestamp"), (21, "names_1.csv", 2, "1, Ana, Peru, 5 "), (22, "names_1.csv", 3, "x, Ana, Peru, "),
    (23, "users_1.dat", 3, "1::F::30::1::0 1"), (24, "users_1.dat", 3, "1::F:: 30::1::01"), (25, "users_1.dat", 3, "99999999999::F::99999999999::1::"),
    (26, "ratings_1.dat", 1, "1::2::::4"), (27, "ratings_1.dat", 1, "1::2::3"), (28, "other_1.dat", 1, "1"), (29, "ratings", 1, "1")]


def test_catalogue_versions_follow_the_files(spark):
    lines = spark.createDataFrame(LANDED, TABLE_SCHEMAS["landing_lines"]).repartition(3)
    assert {tuple(r) for r in films.catalogue_history(lines).collect()} == {
        (1, 1, "Old", "x", "movies_a.dat", 1, False), (1, 2, "New", "x", "movies_b.dat", 1, False),
        (1, 3, "Old", "x", "movies_c.dat", 1, False), (1, 4, "Old", "y", "movies_c.dat", 3, True),
        (2, 1, None, None, "movies_b.dat", 4, True)}


def test_landed_files_are_audited(spark):
    audited = landing.audited_lines(spark.createDataFrame(LANDED, TABLE_SCHEMAS["landing_lines"]).repartition(3))
    assert {tuple(r) for r in landing.landing_file_audit(audited).collect()} == {
        ("movies_a.dat", "movies", 1, 0, 2, 1), ("movies_b.dat", "movies", 2, 1, 4, 0), ("movies_c.dat", "movies", 1, 0, 3, 2),
        ("names_1.csv", "names", 1, 0, 2, 1), ("users_1.dat", "users", 3, 2, 3, 2), ("ratings_1.dat", "ratings", 2, 0, 2, 1)}
    assert sorted(r.line_id for r in audited.where("damaged").collect()) == [14, 17, 18, 22, 24, 25, 27]


def test_retention_of_raters(spark):
    month = lambda n: 1_577_836_800 + n * 2_678_400  # the first days of 2020, then steps of 31 days
    rows = [(1, month(0)), (1, month(0)), (1, month(2)), (2, month(0) + 5), (3, month(13)), (3, month(11)), (None, month(0)), (4, None)]
    got = activity.rater_retention(spark.createDataFrame(rows, "user_id long, rated_at long"))
    assert {tuple(r) for r in got.collect()} == {
        ("2020-01", 0, 2, 2, 1.0), ("2020-01", 2, 2, 1, 0.5), ("2020-12", 0, 1, 1, 1.0), ("2020-12", 2, 1, 1, 1.0)}
