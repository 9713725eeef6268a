"""Rating statistics by genre and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.genres import genre_list
from reelstat.functions.titles import release_year
from reelstat.plans.catalogue import movie_genres_exploded, rated


def _per_movie_totals(ratings: DataFrame) -> DataFrame:
    """Count and sum of non-null ratings per movie. Reducing the fact table
    to one row per movie first means the genre fan-out (a few genres per
    movie) multiplies movies, never ratings."""
    return (rated(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings (each counted once per genre of its movie), their
    mean, and the number of rated movies."""
    totals = _per_movie_totals(ratings)
    return (totals.join(movie_genres_exploded(movies), "movie_id", "inner")
            .groupBy("genre")
            .agg(F.sum("_n").alias("rating_count"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("movie_count")))


def movie_genre_years(movies: DataFrame) -> DataFrame:
    """Distinct (movie, genre, release year) over all listings of a movie;
    each listing pairs its own genres with its own title's year."""
    return (movies.where(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
            .select("movie_id", release_year(F.col("title")).alias("release_year"),
                    F.explode(genre_list(F.col("genres"))).alias("genre"))
            .distinct())


def genre_year_rollup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating counts per (genre, release year), per genre and in total.

    ``rollup`` computes the three levels in one aggregation; ``grouping_id``
    tells a subtotal's null apart from a genuinely unknown year.
    """
    totals = _per_movie_totals(ratings).select("movie_id", "_n")
    pairs = totals.join(movie_genre_years(movies), "movie_id", "inner")
    rolled = (pairs.rollup("genre", "release_year")
              .agg(F.sum("_n").alias("rating_count"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "genre_year")
             .when(F.col("_gid") == 1, "genre").otherwise("all"))
    return rolled.select(level.alias("level"), "genre",
                         F.col("release_year").cast("int").alias("release_year"),
                         F.col("rating_count").cast("bigint").alias("rating_count"))
