"""Bucketed timeline scans against a brute-force computation, including a hot
user whose rows cross many buckets and rows sharing a time."""

import random
from collections import Counter, defaultdict

import pytest

from reelstat.operators.sequences import previous_time, sessionize
from reelstat.plans import activity


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for user in range(1, 8):
        t = 1_600_000_000
        n = 400 if user == 1 else rnd.randint(1, 30)
        for _ in range(n):
            t += rnd.choice([0, 0, 5, 60, 600, 1799, 1800, 1801, 3600, 7200, 90000])
            rows.append((user, rnd.randint(1, 20), t))
    rows += [(None, 1, 1_600_000_000), (3, 2, None)]
    return rows


def _brute_prev(rows):
    per_user = defaultdict(list)
    for u, _, t in rows:
        if u is not None and t is not None:
            per_user[u].append(t)
    out = Counter()
    for u, times in per_user.items():
        times.sort()
        for i, t in enumerate(times):
            out[(u, t, times[i - 1] if i else None)] += 1
    return out


def _brute_sessions(rows, gap=1800):
    per_user = defaultdict(list)
    for u, m, t in rows:
        if u is not None and t is not None:
            per_user[u].append((t, m))
    out = Counter()
    for u, items in per_user.items():
        items.sort(key=lambda x: x[0])
        sessions, current, prev = [], [], None
        for t, m in items:
            if prev is not None and t - prev > gap:
                sessions.append(current)
                current = []
            current.append((t, m))
            prev = t
        sessions.append(current)
        for s in sessions:
            out[(u, s[0][0], s[-1][0], len(s), len({m for _, m in s if m is not None}))] += 1
    return out


@pytest.mark.parametrize("bucket", [60, 3600, 10 ** 9])
def test_previous_time_matches_sorting(spark, bucket):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rated_at BIGINT")
    got = Counter((r.user_id, r.rated_at, r.prev_time) for r in
                  previous_time(df, "user_id", "rated_at", bucket_seconds=bucket).collect())
    assert got == _brute_prev(rows)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_sessions_match_brute_force(spark, bucket):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rated_at BIGINT")
    from pyspark.sql import functions as F
    s = sessionize(df, "user_id", "rated_at", 1800, bucket_seconds=bucket)
    got = Counter(tuple(r) for r in s.groupBy("user_id", "session_start").agg(
        F.max("rated_at"), F.count("*"), F.countDistinct("movie_id")).collect())
    assert got == _brute_sessions(rows)


def test_user_sessions_query_shape(spark):
    rows = _rows(3)
    df = spark.createDataFrame([(u, m, 3, t, None) for u, m, t in rows],
                               "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, "
                               "received_at TIMESTAMP")
    out = activity.user_sessions(df)
    assert out.columns == ["user_id", "session_start", "session_end", "rating_rows",
                           "distinct_movies"]
    assert Counter(tuple(r) for r in out.collect()) == _brute_sessions(rows)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_sequence_numbers_match_sorting(spark, bucket):
    from pyspark.sql import functions as F
    from reelstat.operators.sequences import sequence_numbers
    rows = _rows(5) + [(1, 3, None), (None, 4, 1_600_000_500)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rated_at BIGINT")
    got = Counter(tuple(r) for r in sequence_numbers(
        df, "user_id", "rated_at", [F.col("movie_id").asc_nulls_last()],
        bucket_seconds=bucket).select("user_id", "movie_id", "rated_at", "sequence").collect())
    per_user = defaultdict(list)
    for u, m, t in rows:
        per_user[u].append((t is None, t or 0, m is None, m or 0, u, m, t))
    want = Counter()
    for items in per_user.values():
        for i, item in enumerate(sorted(items), start=1):
            want[(item[4], item[5], item[6], i)] += 1
    assert got == want
