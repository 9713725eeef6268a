"""Publishing datasets and reading them back: formats, modes, partitions.

Each function writes to a path it is given and returns what it reads back,
so the round trip itself is the result.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.calendar import epoch_date
from reelstat.plans.checks import RATING_COLUMNS, classify_ratings
from reelstat.sinks.writers import (
    count_rows, normalize_format, normalize_mode, read_by_format, read_csv_lossless,
    write_by_format, write_csv_single, write_orc, write_parquet,
    write_parquet_partitioned,
)
from reelstat.sources.files import read_orc

log = logging.getLogger(__name__)

MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
PARTITIONED_RATINGS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, "
    "received_at TIMESTAMP, rated_year INT, rated_month STRING")


def csv_round_trip(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Export the catalogue as one headerless CSV file and read it back with
    its schema; nulls, empty strings, quotes, padding and Unicode survive."""
    write_csv_single(movies, path, header=False)
    return read_csv_lossless(spark, path, MOVIES_SCHEMA)


def csv_with_inferred_types(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back letting Spark infer
    each column's type from the data."""
    write_csv_single(df, path, header=True)
    return read_csv_lossless(spark, path, header=True, infer=True)


def orc_with_schema(spark: SparkSession, users: DataFrame, path: str,
                    schema: str = "user_id BIGINT, zip_code STRING, age INT") -> DataFrame:
    """Store the register as ORC, then read it with a schema that selects and
    orders columns by name."""
    write_orc(users, path)
    return read_orc(spark, path, schema)


def with_rating_month(ratings: DataFrame) -> DataFrame:
    """Ratings with the UTC year (int) and zero-padded month (text) of the
    rated time; both null when the time is null."""
    d = epoch_date(F.col("rated_at"))
    return ratings.select(*RATING_COLUMNS,
                          F.year(d).alias("rated_year"),
                          F.lpad(F.month(d).cast("string"), 2, "0").alias("rated_month"))


def write_ratings_by_month(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write ratings partitioned by year, then month, replacing earlier
    content, and read the dataset back with the partition columns typed."""
    write_parquet_partitioned(with_rating_month(ratings), path,
                              ["rated_year", "rated_month"])
    return spark.read.schema(PARTITIONED_RATINGS_SCHEMA).parquet(path)


def read_rating_month(spark: SparkSession, path: str, year: int, month: str) -> DataFrame:
    """One month of the partitioned ratings; the filter on the partition
    columns prunes the scan to that month's folder."""
    return (spark.read.schema(PARTITIONED_RATINGS_SCHEMA).parquet(path)
            .where((F.col("rated_year") == year) & (F.col("rated_month") == month))
            .select(*RATING_COLUMNS))


# Save modes applied in turn by the save-mode check.
SAVE_MODE_STEPS = ["overwrite", "append", "ignore", "error", "overwrite"]


def save_mode_steps(spark: SparkSession, df: DataFrame, path: str,
                    modes: list[str] = SAVE_MODE_STEPS) -> DataFrame:
    """Write ``df`` to ``path`` once per mode and report, per step, whether
    the write failed and how many rows the path holds afterwards."""
    results = []
    for step, mode in enumerate(modes, start=1):
        failed = False
        try:
            write_parquet(df, path, mode=normalize_mode(mode))
        except AnalysisException as exc:
            log.info("step %d (%s) refused: %s", step, mode, exc)
            failed = True
        results.append((step, mode, failed, count_rows(spark.read.parquet(path))))
    return spark.createDataFrame(
        results, "step INT, mode STRING, failed BOOLEAN, row_count BIGINT")


# Format requests sent through the router by the router check.
ROUTER_REQUESTS = ["parquet", "PARQUET", "csv", "Csv", "orc", "cvs"]


def route_by_format(spark: SparkSession, df: DataFrame, name: str, root: str,
                    requests: list[str] = ROUTER_REQUESTS) -> DataFrame:
    """Send ``df`` through the format router once per request; unknown
    formats are rejected before anything is written."""
    results = []
    for fmt in requests:
        try:
            normalize_format(fmt)
        except ValueError as exc:
            log.info("format %r rejected: %s", fmt, exc)
            results.append((fmt, True, None, None))
            continue
        path = write_by_format(df, name, root, fmt)
        back = read_by_format(spark, path, fmt, schema=df.schema)
        rel = path[len(root.rstrip("/")) + 1:]
        results.append((fmt, False, rel, count_rows(back)))
    return spark.createDataFrame(
        results, "requested STRING, rejected BOOLEAN, path STRING, row_count BIGINT")


CLASSIFIED_SCHEMA = ("user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, "
                     "received_at TIMESTAMP, reason STRING, valid BOOLEAN")


def write_classified_ratings(spark: SparkSession, ratings: DataFrame, movies: DataFrame,
                             path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid ratings to ``<path>/valid=true`` and invalid ones, with the
    first reason they failed, to ``<path>/valid=false``; return both as read
    back.

    One write fills both folders, so the ratings are scanned and looked up in
    the catalogue once.
    """
    classified = classify_ratings(ratings, movies).withColumn("valid", F.col("reason").isNull())
    classified.write.mode("overwrite").partitionBy("valid").parquet(path)
    written = spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)
    return (written.where("valid").select(*RATING_COLUMNS),
            written.where("NOT valid").select(*RATING_COLUMNS, "reason"))
