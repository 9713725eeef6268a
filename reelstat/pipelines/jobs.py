"""The ratings job and the names job, and running a job by name.

The ratings job loads the catalogue, the ratings and the user register,
counts and checks them, computes per-movie statistics and each user's top 3,
and publishes seven datasets::

    df_csv/ori_movies  df_parquet/ori_movies  df_orc/ori_movies
    df_parquet/ori_ratings  df_parquet/ori_users
    df_parquet/movies_stats  df_parquet/user_top_movies

Every write overwrites, and Spark's commit protocol makes a dataset visible
only once it is complete, so a job stopped part-way is repaired by running it
again. Text input is published first and both results are computed from
its Parquet copies, so text is parsed exactly once; typed input feeds the
results directly. The caller owns the session; jobs never stop it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.quality import null_check, row_counts
from reelstat.pipelines.concurrency import run_together
from reelstat.pipelines.config import JobConfig
from reelstat.plans.catalogue import movie_rating_stats, user_top_movies
from reelstat.sinks.writers import dataset_path, read_by_format, write_by_format
from reelstat.sources.landing import (
    name_data_lines, parse_movie_lines, parse_name_csv_lines, parse_rating_lines,
    parse_user_lines,
)
from reelstat.sources.files import (
    MOVIES_TEXT_SCHEMA, RATINGS_TEXT_SCHEMA, USERS_TEXT_SCHEMA, load_baby_names, read_csv_schema,
)
from reelstat.sources.tables import Tables

log = logging.getLogger(__name__)

RESULT_SCHEMA = "dataset STRING, format STRING, path STRING, row_count BIGINT"

# (dataset, format) in the order the ratings job publishes them.
RATINGS_JOB_OUTPUTS = [
    ("ori_movies", "csv"), ("ori_movies", "parquet"), ("ori_movies", "orc"),
    ("ori_ratings", "parquet"), ("ori_users", "parquet"),
    ("movies_stats", "parquet"), ("user_top_movies", "parquet"),
]

Progress = Callable[[str, str, str], None]


def _report_inputs(movies: DataFrame, ratings: DataFrame, users: DataFrame) -> None:
    """Log the row count of each input and the null check of the catalogue
    key, computed together in one Spark job. The check only reports."""
    counts = row_counts({"movies": movies, "ratings": ratings, "users": users})
    check = null_check(movies, "movie_id").select(
        F.lit("movies.movie_id is null").alias("table_name"),
        F.col("null_count").alias("row_count"))
    report = {r.table_name: r.row_count for r in counts.unionByName(check).collect()}
    for name in ("movies", "ratings", "users"):
        log.info("input %s: %d rows", name, report[name])
    nulls = report["movies.movie_id is null"]
    if nulls == 0:
        log.info("null check of movies.movie_id passed")
    else:
        log.warning("null check of movies.movie_id failed: %d null ids; the job "
                    "continues, drop_null_key_movies cleans them on request", nulls)


def written_datasets(spark: SparkSession, root: str, schemas: dict, nulls: bool = False) -> DataFrame:
    """One row per published dataset with the rows read back from its path and,
    with ``nulls``, the null values in all its columns (``null_values``).
    Lazy: the counts run when the caller evaluates the result."""
    parts = []
    for name, fmt in RATINGS_JOB_OUTPUTS:
        path = dataset_path(root, name, fmt)
        back = read_by_format(spark, path, fmt, schema=schemas[name] if fmt == "csv" else None)
        counts = [F.count(F.lit(1)).alias("row_count")]
        if nulls:
            counts.append(reduce(Column.__add__, [F.count_if(F.isnull(c)) for c in back.columns]).alias("null_values"))
        parts.append(back.agg(*counts).select(
            F.lit(name).alias("dataset"), F.lit(fmt).alias("format"),
            F.lit(f"df_{fmt}/{name}").alias("path"), *(["row_count", "null_values"] if nulls else ["row_count"])))
    return reduce(DataFrame.unionByName, parts)


def publish_ratings_datasets(spark: SparkSession, movies: DataFrame, ratings: DataFrame,
                             users: DataFrame, output_root: str,
                             progress: Progress | None = None,
                             from_copies: bool = False,
                             one_by_one: bool = False) -> DataFrame:
    """Count and check the inputs, publish the seven datasets and return one
    row per dataset with the rows read back.

    With ``from_copies`` the statistics and the top 3 are computed from the
    published Parquet copies of the inputs (worth it when the inputs are
    text, which is then parsed once); otherwise they are computed from the
    inputs directly and all seven writes are submitted together.
    ``one_by_one`` writes the datasets in order instead, so that a failure
    leaves all later ones unwritten.
    """
    _report_inputs(movies, ratings, users)

    def publish(df: DataFrame, name: str, fmt: str) -> str:
        path = write_by_format(df, name, output_root, fmt)
        log.info("wrote %s as %s to %s", name, fmt, path)
        if progress is not None:
            progress(name, fmt, path)
        return path

    def results(m: DataFrame, r: DataFrame) -> list:
        return [(movie_rating_stats(m, r), "movies_stats", "parquet"),
                (user_top_movies(m, r, 3), "user_top_movies", "parquet")]

    copies = [(movies, "ori_movies", "csv"), (movies, "ori_movies", "parquet"),
              (movies, "ori_movies", "orc"), (ratings, "ori_ratings", "parquet"),
              (users, "ori_users", "parquet")]
    write = _run_in_order if one_by_one else _run_together
    # Independent writes are submitted together, so small writes share the
    # cluster with large ones instead of queueing behind them.
    if from_copies:
        write(copies, publish)

        def published(name: str) -> DataFrame:
            return spark.read.parquet(dataset_path(output_root, name, "parquet"))

        write(results(published("ori_movies"), published("ori_ratings")), publish)
    else:
        write(copies + results(movies, ratings), publish)
    return written_datasets(spark, output_root, {"ori_movies": movies.schema})


def _run_together(writes, publish) -> None:
    run_together([partial(publish, df, name, fmt) for df, name, fmt in writes])


def _run_in_order(writes, publish) -> None:
    for df, name, fmt in writes:
        publish(df, name, fmt)


def ratings_job(spark: SparkSession, tables_root: str, output_root: str,
                progress: Progress | None = None, one_by_one: bool = False) -> DataFrame:
    """The ratings job over the typed tables of ``tables_root``."""
    t = Tables(spark, tables_root)
    return publish_ratings_datasets(spark, t.movies, t.ratings, t.users, output_root,
                                    progress, one_by_one=one_by_one)


def text_ratings_job(spark: SparkSession, lines: DataFrame, output_root: str,
                     progress: Progress | None = None) -> DataFrame:
    """The ratings job over landed ``::``-delimited text lines."""
    movies = parse_movie_lines(lines).select("movie_id", "title", "genres")
    ratings = parse_rating_lines(lines).select("user_id", "movie_id", "rating", "rated_at")
    users = parse_user_lines(lines).select("user_id", "gender", "age", "occupation",
                                           "zip_code")
    return publish_ratings_datasets(spark, movies, ratings, users, output_root, progress,
                                    from_copies=True)


def names_job(spark: SparkSession, lines: DataFrame, sep: str = ",",
              header: bool = True) -> DataFrame:
    """Load the landed name files (header skipped, fields trimmed) and report
    how many name rows they hold, one row ``row_count``."""
    parsed = parse_name_csv_lines(lines, sep=sep, header=header)
    return parsed.agg(F.count(F.lit(1)).alias("row_count"))


def name_line_count(lines: DataFrame) -> DataFrame:
    """Name data lines counted without parsing, to cross-check the job."""
    return name_data_lines(lines).agg(F.count(F.lit(1)).alias("row_count"))


def file_ratings_job(spark: SparkSession, config: JobConfig) -> DataFrame:
    """The ratings job over the three delimited text files that the configuration names."""
    options = {"sep": config.delimiter or "::", "header": config.header or False}
    movies, ratings, users = (read_csv_schema(spark, path, schema, quote="", **options) for path, schema in (
        (config.movies_path, MOVIES_TEXT_SCHEMA), (config.ratings_path, RATINGS_TEXT_SCHEMA),
        (config.users_path, USERS_TEXT_SCHEMA)))
    return publish_ratings_datasets(spark, movies, ratings, users, config.output_root, from_copies=True)


def _run_ratings(spark: SparkSession, config: JobConfig) -> DataFrame:
    paths = [config.movies_path, config.ratings_path, config.users_path]
    if any(paths) != all(paths):
        raise ValueError("the ratings job needs all of movies_path, ratings_path and users_path, or none")
    result = (file_ratings_job(spark, config) if all(paths)
              else ratings_job(spark, config.needs("tables_root"), config.output_root))
    return (result.select(F.lit("ratings").alias("job"), "dataset", "format", "row_count"))


def file_names_job(spark: SparkSession, config: JobConfig) -> DataFrame:
    """The names of the CSV files that the configuration names; their number is logged."""
    names = load_baby_names(spark, config.needs("names_path"), config.delimiter or ",", config.header is not False)
    log.info("input names: %d rows", names.count())
    return names


def _run_names(spark: SparkSession, config: JobConfig) -> DataFrame:
    sep, header = config.delimiter or ",", config.header is not False
    if config.names_path:
        names = load_baby_names(spark, config.names_path, sep, header)
        counted = names.agg(F.count(F.lit(1)).alias("row_count"))
    else:
        counted = names_job(spark, Tables(spark, config.needs("tables_root")).landing_lines, sep, header)
    return counted.select(
        F.lit("names").alias("job"), F.lit("names").alias("dataset"),
        F.lit(None).cast("string").alias("format"), "row_count")


# Jobs that can be run by name.
JOBS = {"ratings": _run_ratings, "names": _run_names}


def run_job(spark: SparkSession, name: str, config: JobConfig | dict) -> DataFrame:
    """Run the job called ``name`` (case and surrounding spaces ignored).

    An unknown name raises before anything is written; a failing job raises
    to the caller; the session stays open either way.
    """
    key = name.strip().lower()
    if key not in JOBS:
        raise ValueError(f"unknown job {name!r}; expected one of {sorted(JOBS)}")
    if isinstance(config, dict):
        config = JobConfig.from_dict(config)
    log.info("running job %s", key)
    return JOBS[key](spark, config)
