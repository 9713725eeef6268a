"""Ratings as a star schema: one fact table with movies, users and dates as its dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.calendar import epoch_date
from reelstat.functions.titles import release_year
from reelstat.operators.ranking import first_row_per_key, number_all_rows
from reelstat.pipelines.concurrency import run_together
from reelstat.plans.people import clean_users

#: Key of the row that stands for unknown members in every dimension.
UNKNOWN = 0


def _dimension(members: DataFrame, id_col: str, key: str) -> DataFrame:
    """Members with keys from 1 in the order of their ids, and the row for unknown ones."""
    keyed = number_all_rows(members, [id_col], "_place")
    own = keyed.select((F.col("_place") + 1).alias(key), *members.columns)
    unknown = members.sparkSession.range(1).select(
        F.lit(UNKNOWN).cast("bigint").alias(key), *[F.lit(None).cast(f.dataType).alias(f.name) for f in members.schema])
    return own.unionByName(unknown)


def _date_key(date: Column) -> Column:
    """A date as the number yyyymmdd."""
    return F.coalesce(F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date), F.lit(UNKNOWN)).cast("int")


class RatingWarehouse:
    """The tables ``movies``, ``users``, ``dates`` and ``facts`` under one folder.

    Each fact names exactly one row of every dimension by ``movie_key``,
    ``user_key`` and ``date_key``; key 0 stands for whatever is null or
    missing there. A movie id with several listings counts with the first of
    them by title and genres.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def load(self, movies: DataFrame, ratings: DataFrame, users: DataFrame) -> None:
        """Replace all four tables; facts come last, when their dimensions are stored.

        The inputs must not be read from this warehouse's own folder.
        """
        listed = first_row_per_key(
            movies.where("movie_id IS NOT NULL").select("movie_id", "title", "genres"), ["movie_id"],
            [F.col("title").asc_nulls_last(), F.col("genres").asc_nulls_last()])
        listed = listed.withColumn("release_year", release_year(F.col("title")))
        dates = ratings.select(epoch_date(F.col("rated_at")).alias("rated_on")).distinct().select(
            _date_key(F.col("rated_on")).alias("date_key"), "rated_on", F.year("rated_on").alias("rated_year"),
            F.month("rated_on").alias("rated_month"))
        none = self.spark.range(1).select(
            F.lit(UNKNOWN).alias("date_key"), F.lit(None).cast("date").alias("rated_on"),
            F.lit(None).cast("int").alias("rated_year"), F.lit(None).cast("int").alias("rated_month"))
        run_together([
            lambda: self._write(_dimension(listed, "movie_id", "movie_key"), "movies"),
            lambda: self._write(_dimension(clean_users(users).where("user_id IS NOT NULL"), "user_id", "user_key"), "users"),
            lambda: self._write(dates.where("rated_on IS NOT NULL").unionByName(none), "dates")])
        facts = (ratings.join(self.table("movies").select("movie_id", "movie_key"), "movie_id", "left")
                 .join(self.table("users").select("user_id", "user_key"), "user_id", "left"))
        known = lambda key: F.coalesce(key, F.lit(UNKNOWN)).alias(key)
        self._write(facts.select(known("movie_key"), known("user_key"), _date_key(epoch_date(F.col("rated_at"))).alias("date_key"),
                                 "rating", "rated_at", "received_at"), "facts")

    def volume_report(self) -> DataFrame:
        """Rating rows and mean rating by year of rating, release year and gender.

        Facts are added up by their keys' attributes in each task before they
        are shuffled, so a frequent movie or user makes no large group.
        """
        return (self.table("facts").join(self.table("movies").select("movie_key", "release_year"), "movie_key")
                .join(self.table("users").select("user_key", "gender"), "user_key")
                .join(self.table("dates").select("date_key", "rated_year"), "date_key")
                .groupBy("rated_year", "release_year", "gender")
                .agg(F.count(F.lit(1)).alias("rating_rows"), F.avg("rating").alias("avg_rating")))
