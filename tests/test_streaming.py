"""Streaming jobs resume from their checkpoints without loss or repeats."""

import os

from pyspark.sql import functions as F

from reelstat.streaming.jobs import (
    HOURLY_SCHEMA, MOVIE_STATS_SCHEMA, hourly_counts_stream, ingest_rating_lines,
    latest_versions, movie_stats_stream, publish_hours,
)
from reelstat.sources.tables import TABLE_SCHEMAS

RATINGS = TABLE_SCHEMAS["ratings"]


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_ingest_resumes_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = TABLE_SCHEMAS["landing_lines"]
    _land(spark, landing, "f1", [(1, "ratings_1.dat", 1, "1::2::3::4"),
                                 (2, "movies_1.dat", 1, "1::A::x")], schema)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    ingest_rating_lines(_stream(spark, landing, schema), out, ckpt)
    _land(spark, landing, "f2", [(3, "ratings_1.dat", 1, "1::2::3::4"),
                                 (4, "ratings_2.dat", 1, "")], schema)
    ingest_rating_lines(_stream(spark, landing, schema), out, ckpt)
    ingest_rating_lines(_stream(spark, landing, schema), out, ckpt)
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 3]


def _ratings_rows(t0):
    return [(1, 10, 5, t0, t0 + 5), (2, 10, 3, t0 + 100, t0 + 120),
            (3, 11, 4, t0 + 3600, t0 + 3600 + 7200),      # exactly two hours: on time
            (4, 11, 1, t0 + 3700, t0 + 3700 + 7201),      # late
            (5, None, 2, t0 + 10, t0 + 20), (6, 12, None, t0 + 20, t0 + 30)]


def _with_ts(spark, rows):
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating INT, "
                                     "rated_at BIGINT, recv BIGINT")
    return df.select("user_id", "movie_id", "rating", "rated_at",
                     F.timestamp_seconds("recv").alias("received_at"))


def test_movie_stats_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "ratings")
    t0 = 1_700_000_000
    rows = _ratings_rows(t0)
    _with_ts(spark, rows[:3]).coalesce(1).write.parquet(os.path.join(landing, "a"))
    sink, ckpt = os.path.join(scratch, "stats"), os.path.join(scratch, "ckpt")
    movie_stats_stream(_stream(spark, landing, RATINGS), sink, ckpt)
    _with_ts(spark, rows[3:]).coalesce(1).write.parquet(os.path.join(landing, "b"))
    movie_stats_stream(_stream(spark, landing, RATINGS), sink, ckpt)
    got = {r.movie_id: (r.rating_count, r.min_rating, r.max_rating, r.avg_rating) for r in
           latest_versions(spark, sink, ["movie_id"], MOVIE_STATS_SCHEMA).collect()}
    assert got == {10: (2, 3, 5, 4.0), 11: (1, 4, 4, 4.0)}


def test_hourly_counts_drop_late_rows(spark, scratch):
    landing = os.path.join(scratch, "ratings")
    t0 = 1_700_000_000 - 1_700_000_000 % 3600
    _with_ts(spark, _ratings_rows(t0)).coalesce(1).write.parquet(os.path.join(landing, "a"))
    sink, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    hourly_counts_stream(_stream(spark, landing, RATINGS), sink, ckpt)
    got = {r.window_start: (r.rating_rows, r.avg_rating) for r in
           latest_versions(spark, sink, ["window_start"], HOURLY_SCHEMA).collect()}
    assert got == {t0: (4, 10 / 3), t0 + 3600: (1, 4.0)}


def test_hourly_counts_do_not_depend_on_file_order(spark, scratch):
    h = 1_700_000_000 - 1_700_000_000 % 3600
    for name, hours in (("forward", range(8)), ("backward", range(7, -1, -1))):
        landing = os.path.join(scratch, name)
        for i in hours:
            _with_ts(spark, [(i, 1, i % 5 + 1, h + 3600 * i, h + 3600 * i + 9)]).coalesce(1).write.parquet(
                os.path.join(landing, str(i)))
        sink = os.path.join(scratch, f"{name}-out")
        hourly_counts_stream(_stream(spark, landing, RATINGS), sink, f"{sink}-ckpt")
        # Five hours on, ratings of the fourth hour may still arrive in time.
        publish_hours(spark, sink, f"{sink}-once", received_until=h + 5 * 3600)
        assert spark.read.parquet(f"{sink}-once").count() == 3
        publish_hours(spark, sink, f"{sink}-once")
        publish_hours(spark, sink, f"{sink}-once")
        got = spark.read.parquet(f"{sink}-once").collect()
        assert sorted(map(tuple, got)) == [(h + 3600 * i, 1, i % 5 + 1.0) for i in range(8)]


def test_lateness_is_exact_to_the_microsecond(spark):
    from reelstat.functions.calendar import arrived_later_than
    df = spark.createDataFrame(
        [(1, 1_700_000_000, 1_700_007_200_000_000), (2, 1_700_000_000, 1_700_007_200_000_001),
         (3, 1_700_000_000, 1_700_007_199_999_999), (4, None, 1_700_007_200_000_001)],
        "id INT, rated_at BIGINT, micros BIGINT")
    got = {r.id: r.late for r in df.select(
        "id", arrived_later_than(F.timestamp_micros("micros"), F.col("rated_at"), 7200)
        .alias("late")).collect()}
    assert got == {1: False, 2: True, 3: False, 4: None}


def test_final_only_hours_are_written_once_after_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "ratings")
    h = 1_700_000_000 - 1_700_000_000 % 3600
    sink, ckpt = os.path.join(scratch, "final"), os.path.join(scratch, "ckpt")
    _with_ts(spark, [(1, 1, 4, h + 10, h + 20), (2, 1, 2, h + 20, h + 30)]) \
        .coalesce(1).write.parquet(os.path.join(landing, "a"))
    hourly_counts_stream(_stream(spark, landing, RATINGS), sink, ckpt, final_only=True)
    _with_ts(spark, [(3, 2, 5, h + 5 * 3600, h + 5 * 3600 + 1)]) \
        .coalesce(1).write.parquet(os.path.join(landing, "b"))
    hourly_counts_stream(_stream(spark, landing, RATINGS), sink, ckpt, final_only=True)
    _with_ts(spark, [(4, 2, 1, h + 9 * 3600, h + 9 * 3600 + 1)]) \
        .coalesce(1).write.parquet(os.path.join(landing, "c"))
    hourly_counts_stream(_stream(spark, landing, RATINGS), sink, ckpt, final_only=True)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == [(h, 2, 3.0), (h + 5 * 3600, 1, 5.0)]


def test_compacted_reads_equal_full_reads(spark, scratch):
    from reelstat.streaming.jobs import compact_versions
    landing = os.path.join(scratch, "ratings")
    t0 = 1_700_000_000
    rows = _ratings_rows(t0)
    sink, ckpt, snaps = (os.path.join(scratch, n) for n in ("stats", "ckpt", "snapshots"))
    _with_ts(spark, rows[:2]).coalesce(1).write.parquet(os.path.join(landing, "a"))
    movie_stats_stream(_stream(spark, landing, RATINGS), sink, ckpt)
    assert compact_versions(spark, sink, ["movie_id"], MOVIE_STATS_SCHEMA, snaps) is not None
    _with_ts(spark, rows[2:]).coalesce(1).write.parquet(os.path.join(landing, "b"))
    movie_stats_stream(_stream(spark, landing, RATINGS), sink, ckpt)

    def read(snapshots=None):
        return sorted(tuple(r) for r in latest_versions(
            spark, sink, ["movie_id"], MOVIE_STATS_SCHEMA, snapshots).collect())

    assert read(snaps) == read()
    compact_versions(spark, sink, ["movie_id"], MOVIE_STATS_SCHEMA, snaps)
    assert read(snaps) == read()
    assert dict((r[0], r[1]) for r in read(snaps)) == {10: 2, 11: 1}


def test_top_movies_do_not_depend_on_batches_or_restarts(spark, scratch):
    from reelstat.plans.catalogue import user_top_movies
    from reelstat.streaming.top_movies import current_top_movies, user_top_movies_stream
    t, big = 1_700_000_000, 2 ** 60
    rows = [(1, 10, 3, t, t), (1, 11, 5, t, t), (1, 10, 3, t, t), (None, 12, 4, t, t), (2, None, 5, t, t), (2, 11, None, t, t),
            (1, 12, 4, t - 9 ** 8, t), (2, big + 1, 2, t, t), (None, 10, 4, t, t), (1, 11, 5, t, t), (3, 99, 5, t, t), (2, big, 2, t, t),
            (None, None, None, t, t), (3, 10, 1, None, t)]
    movies = spark.createDataFrame([(10, "A", None), (11, "B", None), (11, "B2", None), (12, "C", None), (big, "D", None)], TABLE_SCHEMAS["movies"])
    landing, sink = os.path.join(scratch, "ratings"), os.path.join(scratch, "top")
    for i, part in enumerate((rows[:5], rows[5:9], rows[9:])):
        for j, row in enumerate(part):
            _with_ts(spark, [row]).coalesce(1).write.parquet(os.path.join(landing, f"{i}-{j}"))
        user_top_movies_stream(_stream(spark, landing, RATINGS).repartition(2), sink, f"{sink}-ckpt")
        so_far = _with_ts(spark, sum((rows[:5], rows[5:9], rows[9:])[:i + 1], []))
        assert sorted(map(repr, current_top_movies(spark, sink, movies).collect())) == sorted(
            map(repr, user_top_movies(movies, so_far, 3).collect()))


def test_top_movies_of_many_users_share_states(spark, scratch):
    from reelstat.streaming.top_movies import USER_GROUPS, current_top_movies, user_top_movies_stream
    landing, sink, users = os.path.join(scratch, "landing"), os.path.join(scratch, "top"), USER_GROUPS + 500
    ratings = spark.range(users).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"), F.lit(4).alias("rating"))
    ratings.write.parquet(landing)
    done = user_top_movies_stream(spark.readStream.schema(ratings.schema).parquet(landing), sink, f"{sink}-ckpt")
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in done.recentProgress) <= USER_GROUPS
    movies = spark.createDataFrame([(1, "One")], "movie_id long, title string")
    assert current_top_movies(spark, sink, movies).count() == users
