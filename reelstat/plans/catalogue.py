"""Per-movie statistics, per-user rankings and catalogue views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.genres import genre_list
from reelstat.functions.titles import release_year, title_name
from reelstat.operators.aggregate import group_stats
from reelstat.operators.quality import clean_null_keys
from reelstat.operators.ranking import number_all_rows, top_k_per_group

STATS_COLUMNS = ["movie_id", "title", "genres", "min_rating", "max_rating", "avg_rating"]
TOP_COLUMNS = ["user_id", "movie_id", "title", "rating", "rating_number"]


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that can count in a movie's statistics."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    """``movie_id, min_rating, max_rating, avg_rating`` over non-null ratings;
    repeats, re-ratings and out-of-range values all count."""
    return group_stats(rated(ratings).select("movie_id", "rating"), ["movie_id"],
                       "rating", prefix="_").select(
        "movie_id",
        F.col("_min").alias("min_rating"),
        F.col("_max").alias("max_rating"),
        F.col("_avg").alias("avg_rating"))


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue row with the min, max and mean of its movie's ratings.

    The fact table is reduced to one row per movie (partial aggregation, so
    the hot movie costs one row per input partition) before it meets the
    catalogue; the catalogue side of the left join is preserved, so unrated
    movies and null ids keep null statistics and a repeated id repeats its
    statistics. Sorted by movie id, nulls last.
    """
    stats = rating_stats_per_movie(ratings)
    return (movies.join(stats, "movie_id", "left")
            .select(*STATS_COLUMNS)
            .orderBy(F.col("movie_id").asc_nulls_last()))


# Range and mean of a value per key, over any frame; rows without key or value don't count.
VALUE_RANGE_SQL = """
FROM {frame}
|> WHERE IDENTIFIER(:key) IS NOT NULL AND IDENTIFIER(:value) IS NOT NULL
|> AGGREGATE min(IDENTIFIER(:value)) AS low, max(IDENTIFIER(:value)) AS high,
             mean(IDENTIFIER(:value)) AS middle
   GROUP BY IDENTIFIER(:key) AS key
"""

# The k rows of each group with the highest values, numbered; ties go to the lower tie-breaker.
HIGHEST_PER_GROUP_SQL = """
FROM {frame}
|> EXTEND row_number() OVER (
       PARTITION BY IDENTIFIER(:group)
       ORDER BY IDENTIFIER(:value) DESC NULLS LAST, IDENTIFIER(:tie) NULLS LAST) AS place
|> WHERE place <= :k
"""


def movie_rating_stats_sql(spark: SparkSession, movies: DataFrame,
                           ratings: DataFrame) -> DataFrame:
    """The same statistics through Spark SQL. Frames are passed as arguments,
    so no session view is created or replaced."""
    ranges = spark.sql(VALUE_RANGE_SQL, args={"key": "movie_id", "value": "rating"}, frame=ratings)
    return spark.sql("""
        FROM {movies} AS listing
        |> LEFT JOIN {ranges} AS found ON found.key = listing.movie_id
        |> SELECT movie_id, title, genres, low AS min_rating, high AS max_rating,
                  middle AS avg_rating
        |> ORDER BY movie_id NULLS LAST""", movies=movies, ranges=ranges)


def movie_stats_preview(movies: DataFrame, ratings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` statistics rows in movie id, title, genres order
    (nulls last); planned as a per-partition top-n, not a full sort."""
    stats = movie_rating_stats(movies, ratings)
    return stats.orderBy(F.col("movie_id").asc_nulls_last(),
                         F.col("title").asc_nulls_last(),
                         F.col("genres").asc_nulls_last()).limit(n)


def user_top_movies(movies: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """Each rater's ``k`` best-rated movies with titles.

    Rows are ranked per user (rating descending, then movie id, nulls last)
    before the catalogue lookup, so a rating of an unknown movie takes a slot
    and then vanishes, leaving a gap in ``rating_number``. The rank filter is
    planned as a partial and a final ``WindowGroupLimit``, which keeps hot
    users from flooding one task.
    """
    top = top_k_per_group(
        ratings.select("user_id", "movie_id", "rating"), ["user_id"],
        [F.col("rating").desc_nulls_last(), F.col("movie_id").asc_nulls_last()],
        k, name="rating_number")
    return (top.join(movies.select("movie_id", "title"), "movie_id", "inner")
            .select(*TOP_COLUMNS)
            .orderBy(F.col("user_id").asc_nulls_last(), "rating_number"))


def user_top_movies_sql(spark: SparkSession, movies: DataFrame, ratings: DataFrame,
                        k: int = 3) -> DataFrame:
    """Each user's top ``k`` through Spark SQL, cut to ``k`` before titles are
    looked up; no session view is touched."""
    best = spark.sql(HIGHEST_PER_GROUP_SQL, frame=ratings, args={
        "group": "user_id", "value": "rating", "tie": "movie_id", "k": k})
    return spark.sql("""
        FROM {best}
        |> JOIN {movies} USING (movie_id)
        |> SELECT user_id, movie_id, title, rating, place AS rating_number
        |> ORDER BY user_id NULLS LAST, rating_number""", best=best, movies=movies)


def movies_never_rated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue ids without any non-null rating. The rated ids are
    made distinct map-side before the anti join, so the fact table shrinks
    to one row per movie and partition before it is shuffled."""
    ids = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    rated_ids = rated(ratings).select("movie_id").distinct()
    return ids.join(rated_ids, "movie_id", "left_anti")


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with the number of listings and
    of distinct non-null titles among them."""
    return (movies.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("title").alias("distinct_titles"))
            .where(F.col("listings") > 1))


def drop_null_key_movies(movies: DataFrame) -> DataFrame:
    """Opt-in cleanup after a failed null check: catalogue rows with an id."""
    return clean_null_keys(movies, ["movie_id"])


def movie_title_year(movies: DataFrame) -> DataFrame:
    """Each catalogue row with the bare title and the release year taken from
    trailing ``(YYYY)``."""
    return movies.select("movie_id", "title",
                         title_name(F.col("title")).alias("title_name"),
                         release_year(F.col("title")).alias("release_year"))


def movie_genres_exploded(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie, genre); genres are trimmed and
    lower-cased, and a movie listed several times gets the union."""
    return (movies.where(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
            .select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
            .distinct())


def numbered_results(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of the movie statistics and of the users' top 3 with their places in the job's order.

    Nulls stand last; rows that the job's order leaves tied follow their title.
    """
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    stats = movie_rating_stats(movies, ratings).select(
        F.lit("movies_stats").alias("dataset"), none("user_id", "bigint"), none("rating_number", "int"), "movie_id", "title")
    top = user_top_movies(movies, ratings, 3).select(
        F.lit("user_top_movies").alias("dataset"), "user_id", "rating_number", "movie_id", "title")
    by_movie = [F.asc_nulls_last("movie_id"), F.asc_nulls_last("title")]
    by_user = [F.asc_nulls_last("user_id"), F.asc("rating_number"), F.asc_nulls_last("title")]
    both = number_all_rows(stats, by_movie, "_place").unionByName(number_all_rows(top, by_user, "_place"))
    return both.select("dataset", (F.col("_place") + 1).alias("position"), "user_id", "rating_number", "movie_id", "title")
