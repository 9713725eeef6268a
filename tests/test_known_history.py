"""Histories without knowledge of the future. All ratings are made up for these tests."""

import datetime as dt
import random

from reelstat.operators.history import with_totals_before
from reelstat.plans.known_history import ratings_with_known_history
from reelstat.sources.tables import TABLE_SCHEMAS
from tests.compare import normalized

COLUMNS = "user_id, movie_id, rated_at, rating, user_ratings, user_avg, movie_ratings, movie_avg"


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _frame(spark, rows):
    return spark.createDataFrame([(u, m, r, t, _at(got)) for u, m, r, t, got in rows], TABLE_SCHEMAS["ratings"])


def _by_hand(rows):
    valid = [r for r in rows if None not in r[:4] and 1 <= r[2] <= 5]
    for user, movie, rating, at, _ in valid:
        found = []
        for place, key in enumerate((user, movie)):
            known = [r[2] for r in valid if r[place] == key and max(r[3], r[4]) < at]
            found += [len(known), sum(known) / len(known) if known else None]
        yield (user, movie, at, rating, *found)


def test_a_rating_counts_once_it_is_made_and_received(spark):
    rows = [(1, 10, 4, 100, 100), (1, 10, 4, 100, 100),  # a copy; neither knows the other
            (1, 11, 2, 101, 5000), (1, 12, 5, 5000, 5000), (1, 12, 5, 5001, 5001),  # received late
            (2, 10, 1, 101, 50), (None, 10, 3, 90, 90), (2, 10, 9, 90, 90), (2, 10, None, 90, 90), (2, 10, 3, None, 90)]
    got = {(r.user_id, r.rated_at): r for r in ratings_with_known_history(_frame(spark, rows)).collect()}
    assert got[1, 100].user_ratings == 0 and got[1, 100].user_avg is None
    assert (got[1, 5000].user_ratings, got[1, 5000].user_avg) == (2, 4.0)
    assert (got[1, 5001].user_ratings, got[1, 5001].user_avg) == (4, 15 / 4)
    assert (got[2, 101].movie_ratings, got[2, 101].movie_avg) == (2, 4.0)
    assert len(got) == 5


def test_equals_a_search_over_all_rows(spark):
    pick = random.Random(3)
    times = [pick.randrange(-9000, 9000) for _ in range(60)]
    rows = [(pick.choice([1, 1, 1, 2, 3]), pick.choice([7, 7, 8]), pick.randrange(0, 7), at := pick.choice(times),
             at + pick.choice([-5, 0, 0, 1, 4000])) for _ in range(250)]
    result = ratings_with_known_history(_frame(spark, rows))
    assert ", ".join(result.columns) == COLUMNS
    assert normalized(result.collect()) == normalized(_by_hand(rows))


def test_later_knowledge_changes_no_earlier_row(spark):
    rows = [(1, 10, 4, 100, 100), (1, 11, 3, 7300, 7300), (2, 10, 5, 7300, 7301)]
    before = normalized(ratings_with_known_history(_frame(spark, rows)).collect())
    later = [(1, 10, 1, 50, 7300), (2, 11, 1, 9000, 9000)]
    after = normalized(ratings_with_known_history(_frame(spark, rows + later)).collect())
    assert not before - after


def test_no_ratings(spark):
    assert ratings_with_known_history(_frame(spark, [])).count() == 0


def test_rows_are_not_joined_to_their_history(spark):
    result = ratings_with_known_history(_frame(spark, [(1, 10, 4, 100, 100), (1, 11, 3, 7300, 7300)]))
    assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_frequent_keys_have_the_same_totals(spark):
    pick = random.Random(7)
    rows = spark.createDataFrame([(pick.choice([1, 1, 1, 2]), i, at := pick.randrange(20_000), at + pick.choice([0, 900]), i % 5)
                                  for i in range(120)], "k long, i long, at long, known long, v int")
    totals = [normalized(with_totals_before(rows, "k", "at", "known", "v", "n", "total", most).select(
        "i", "k", "n", "total").collect()) for most in (0, 60, 1000)]
    assert totals[0] == totals[1] == totals[2]
