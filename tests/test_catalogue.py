"""Per-movie statistics and per-user top k on small hand-made tables."""

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from reelstat.plans import catalogue

MOVIES = "movie_id BIGINT, title STRING, genres STRING"
RATINGS = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, received_at TIMESTAMP"


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


def _ratings(spark, rows):
    return spark.createDataFrame([(u, m, r, 978300760, None) for u, m, r in rows],
                                 RATINGS).withColumn(
        "received_at", F.timestamp_seconds(F.col("rated_at")))


def golden(spark):
    movies = _movies(spark, [(i, f"Movie {i} (199{i})", "Drama") for i in range(1, 6)])
    ratings = _ratings(spark, [(1, 1, 2), (1, 2, 4), (1, 3, 3), (2, 1, 5), (2, 2, 5),
                               (2, 3, 5), (3, 2, 3), (3, 3, 4), (3, 4, 1)])
    return movies, ratings


def test_statistics_keep_unrated_movies_with_nulls(spark):
    movies, ratings = golden(spark)
    got = catalogue.movie_rating_stats(movies, ratings).select(
        "movie_id", "min_rating", "max_rating", "avg_rating")
    expected = spark.createDataFrame(
        [(1, 2, 5, 3.5), (2, 3, 5, 4.0), (3, 3, 5, 4.0), (4, 1, 1, 1.0), (5, None, None, None)],
        "movie_id BIGINT, min_rating INT, max_rating INT, avg_rating DOUBLE")
    assertDataFrameEqual(got, expected, checkRowOrder=True)


def test_top3_breaks_ties_by_movie_id(spark):
    movies, ratings = golden(spark)
    got = catalogue.user_top_movies(movies, ratings, 3).select(
        "user_id", "movie_id", "rating_number")
    expected = spark.createDataFrame(
        [(1, 2, 1), (1, 3, 2), (1, 1, 3), (2, 1, 1), (2, 2, 2), (2, 3, 3),
         (3, 3, 1), (3, 2, 2), (3, 4, 3)],
        "user_id BIGINT, movie_id BIGINT, rating_number INT")
    assertDataFrameEqual(got, expected, checkRowOrder=True)


def test_sql_forms_agree_and_leave_views_alone(spark):
    movies, ratings = golden(spark)
    spark.createDataFrame([(1,)], "x INT").createOrReplaceTempView("ratings")
    assertDataFrameEqual(catalogue.movie_rating_stats_sql(spark, movies, ratings),
                         catalogue.movie_rating_stats(movies, ratings), checkRowOrder=True)
    assertDataFrameEqual(catalogue.user_top_movies_sql(spark, movies, ratings),
                         catalogue.user_top_movies(movies, ratings, 3), checkRowOrder=True)
    assert spark.table("ratings").columns == ["x"]
    spark.catalog.dropTempView("ratings")


def test_top3_edge_cases(spark):
    movies = _movies(spark, [(1, "A", None), (2, "B", None), (3, "C", None), (4, "D", None),
                             (5, "E", None), (7, "G1", None), (7, "G2", None)])
    ratings = _ratings(spark, [
        (10, 1, 4), (10, 2, 4), (10, 3, 4), (10, 4, 4), (10, 5, 4),  # tie across the cutoff
        (11, 3, 5),                                                   # one rating, unregistered
        (12, 99, 5), (12, 1, 3), (12, 2, 2),                          # best movie unknown
        (13, 2, 4), (13, 2, 4),                                       # the same pair twice
        (14, 7, 5),                                                   # duplicated catalogue id
        (15, 1, None), (15, 2, 1),                                    # null rating ranks last
    ])
    got = {(r.user_id, r.rating_number): r.movie_id
           for r in catalogue.user_top_movies(movies, ratings, 3).collect()
           if r.user_id != 14}
    assert got == {(10, 1): 1, (10, 2): 2, (10, 3): 3, (11, 1): 3, (12, 2): 1, (12, 3): 2,
                   (13, 1): 2, (13, 2): 2, (15, 1): 2, (15, 2): 1}
    titles = sorted(r.title for r in catalogue.user_top_movies(movies, ratings, 3)
                    .where("user_id = 14").collect())
    assert titles == ["G1", "G2"]


def test_empty_ratings_give_null_statistics(spark):
    movies = _movies(spark, [(1, "A", "x"), (None, "B", "y")])
    ratings = spark.createDataFrame([], RATINGS)
    rows = catalogue.movie_rating_stats(movies, ratings).collect()
    assert [(r.movie_id, r.avg_rating) for r in rows] == [(1, None), (None, None)]
    assert catalogue.user_top_movies(movies, ratings, 3).count() == 0


def test_top_k_is_planned_as_window_group_limit(spark):
    movies, ratings = golden(spark)
    plan = catalogue.user_top_movies(movies, ratings, 3)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_statistics_scan_reads_two_rating_columns(spark, tmp_path):
    movies, ratings = golden(spark)
    path = str(tmp_path / "ratings")
    ratings.write.parquet(path)
    stored = spark.read.parquet(path)
    plan = catalogue.movie_rating_stats(movies, stored)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan


def test_movie_with_only_a_null_rating_keeps_null_statistics(spark):
    movies = _movies(spark, [(1, "A", None), (2, "B", None)])
    ratings = _ratings(spark, [(1, 1, None), (1, 2, 4)])
    got = {r.movie_id: (r.min_rating, r.max_rating, r.avg_rating)
           for r in catalogue.movie_rating_stats(movies, ratings).collect()}
    assert got == {1: (None, None, None), 2: (4, 4, 4.0)}
    top = [(r.movie_id, r.rating_number) for r in
           catalogue.user_top_movies(movies, ratings, 3).collect()]
    assert top == [(2, 1), (1, 2)]


def test_top_movies_on_hand_made_rows(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B again"), (3, "C"), (5, "E")],
                                   "movie_id BIGINT, title STRING")
    ratings = spark.createDataFrame(
        [(1, 3, 5), (1, 2, 5), (1, 4, 5), (1, 1, 4), (1, 5, None), (2, 1, 1), (None, 1, 2)],
        "user_id BIGINT, movie_id BIGINT, rating INT")
    # User 1's third place is a movie that the catalogue lacks; movie 2 is listed twice.
    want = {(1, 2, "B", 5, 1), (1, 2, "B again", 5, 1), (1, 3, "C", 5, 2), (2, 1, "A", 1, 1),
            (None, 1, "A", 2, 1)}
    for got in (catalogue.user_top_movies(movies, ratings, 3),
                catalogue.user_top_movies_sql(spark, movies, ratings)):
        assert set(map(tuple, got.collect())) == want
        assert got.count() == 5
    more = want | {(1, 1, "A", 4, 4), (1, 5, "E", None, 5)}
    assert set(map(tuple, catalogue.user_top_movies_sql(spark, movies, ratings, 10).collect())) == more
