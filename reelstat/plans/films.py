"""Films that the catalogue lists under several ids, and the catalogue's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.text import normalize_key
from reelstat.functions.titles import release_year, title_name
from reelstat.operators.groups import connected_ids
from reelstat.plans.catalogue import rated
from reelstat.sources.landing import parse_movie_lines


def film_name(name: Column) -> Column:
    """A title's name as one spelling: case, quotes, spacing and accent form don't matter,
    and a final ``, The`` stands in front; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.replace(normalize_key(name), F.lit('"'), F.lit("")), r"\s+", " "))
    return F.nullif(F.regexp_replace(plain, r"^(.*), the\z", "the $1"), F.lit(""))


def film_stats_across_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each catalogue id with its film and the ratings of all the film's ids.

    Ids with a listing of equal name and release year are the same film, and
    so are ids that a chain of such listings connects. film_id is the film's
    smallest id. Ratings are summed per id before they meet the catalogue.
    """
    ids = movies.where("movie_id IS NOT NULL").select("movie_id", "title").distinct()
    named = ids.select("movie_id", film_name(title_name(F.col("title"))).alias("name"), release_year(F.col("title")).alias("year"))
    films = connected_ids(named, "movie_id", ["name", "year"]).select(F.col("id").alias("movie_id"), "group_id")
    totals = rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    members = (ids.select("movie_id").distinct().join(films, "movie_id", "left").join(totals, "movie_id", "left")
               .select("movie_id", F.coalesce("group_id", "movie_id").alias("film_id"), "n", "total"))
    per_film = members.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("film_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("rating_count"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"))
    return members.select("movie_id", "film_id").join(per_film, "film_id").select(
        "movie_id", "film_id", "film_ids", "rating_count", "avg_rating")


def _changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose title or genres differ from those of the row before, in the order of the files."""
    w = Window.partitionBy(*keys).orderBy("from_file", "from_line")
    same = F.lit(True)
    for name in ("title", "genres"):
        same &= F.col(name).eqNullSafe(F.lag(name).over(w))
    return rows.withColumn("_same", same & (F.row_number().over(w) > 1)).where("NOT _same").drop("_same")


def catalogue_history(lines: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres that the landed catalogue files state.

    A line starts a version if it states something else than the movie's line
    before. Of repeated landings the first counts. Repetitions within a file
    are dropped before the files of a movie come together, so a movie that is
    stated over and over brings few rows to one task.
    """
    first = (lines.where(F.col("file_name").startswith("movies_")).groupBy("file_name", "line_no")
             .agg(F.min_by(F.struct("line_id", "line"), "line_id").alias("first")).select("file_name", "line_no", "first.*"))
    stated = parse_movie_lines(first).where("movie_id IS NOT NULL").select(
        "movie_id", "title", "genres", F.col("file_name").alias("from_file"), F.col("line_no").alias("from_line"))
    versions = _changes(_changes(stated, ["movie_id", "from_file"]), ["movie_id"])
    w = Window.partitionBy("movie_id").orderBy("from_file", "from_line")
    return versions.select(
        "movie_id", F.row_number().over(w).alias("version"), "title", "genres", "from_file", "from_line",
        F.lead("from_file").over(w).isNull().alias("is_current"))
