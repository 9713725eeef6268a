"""Checks of the ratings fact table against the catalogue and the register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.quality import exact_duplicates, null_nan_profile, row_counts
from reelstat.operators.ranking import first_row_per_key

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def valid_rating(rating: Column) -> Column:
    """Stars are 1 to 5."""
    return rating.between(1, 5)


def ratings_of_unknown_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows whose non-null movie id is missing from the catalogue.

    The catalogue side is reduced to distinct ids; adaptive execution
    broadcasts it when it is measured small and otherwise splits the hot
    movie's partition of the fact table.
    """
    ids = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return (ratings.where(F.col("movie_id").isNotNull())
            .join(ids, "movie_id", "left_anti").select(*RATING_COLUMNS))


def ratings_of_unregistered_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings rows whose non-null user id is missing from the register."""
    ids = users.select("user_id").distinct()
    return (ratings.where(F.col("user_id").isNotNull())
            .join(ids, "user_id", "left_anti").select(*RATING_COLUMNS))


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows delivered more than once, identical in all five columns."""
    return exact_duplicates(ratings.select(*RATING_COLUMNS), "copies")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The last row per (user, movie) by rated time, then arrival time, then
    rating (nulls lowest): removes repeats and superseded re-ratings."""
    return first_row_per_key(
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()),
        ["user_id", "movie_id"],
        [F.col("rated_at").desc_nulls_last(), F.col("received_at").desc_nulls_last(),
         F.col("rating").desc_nulls_last()]).select(*RATING_COLUMNS)


def movie_rating_stats_latest(ratings: DataFrame) -> DataFrame:
    """Per-movie statistics over each user's latest rating, when that rating
    is valid (a superseded valid rating is not used instead)."""
    latest = latest_rating_per_pair(ratings).where(valid_rating(F.col("rating")))
    return latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("avg_rating"))


# Reasons a ratings row is quarantined, in the order they are checked.
REJECT_REASONS = ["null_user", "null_movie", "null_rating", "rating_out_of_range",
                  "null_time", "unknown_movie"]


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first failed check, or null.

    The catalogue lookup is a left join against distinct ids carrying a
    marker column, so each row is classified in one pass.
    """
    ids = (movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
           .withColumn("_known", F.lit(True)))
    r = ratings.select(*RATING_COLUMNS).join(ids, "movie_id", "left")
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("movie_id").isNull(), "null_movie")
              .when(F.col("rating").isNull(), "null_rating")
              .when(~valid_rating(F.col("rating")), "rating_out_of_range")
              .when(F.col("rated_at").isNull(), "null_time")
              .when(F.col("_known").isNull(), "unknown_movie"))
    return r.select(*RATING_COLUMNS, reason.alias("reason"))


def table_null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and NaN counts for every column of every named table."""
    return reduce(DataFrame.unionByName,
                  [null_nan_profile(df, name) for name, df in tables.items()])


def input_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named input table with its row count."""
    return row_counts(tables)
