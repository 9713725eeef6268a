"""Incremental loads that are safe to stop and restart.

Both loaders follow the same rule: write the data of a step first, into a
location fixed by the step number (overwriting whatever a stopped attempt
left there), and only then record the step in a small log table. A restart
reads the log, repeats the unrecorded step with the same number, and so
neither loses nor repeats data. Spark's commit protocol makes each write
all-or-nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.sources.landing import parse_rating_lines

log = logging.getLogger(__name__)

Hook = Callable[[str], None]

LOADED_RATINGS_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating",
                          "rated_at"]


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


class RatingFileLoader:
    """Append landed ratings files to a Parquet ratings table, each file name
    once.

    Layout under ``root``: ``data/batch=<n>/`` holds the rows of batch n and
    ``loaded_files/`` records ``(file_name, batch, upto)`` once a batch is
    complete; only recorded batches are part of the table. A file name already recorded - including a copy that landed
    again later - is skipped. Within one batch a file that landed twice is
    read once: each (file, line number) keeps the line of its first landing.

    Line ids grow with arrival. ``upto`` is the line id up to which all files
    are loaded, and only later lines are read, with that filter pushed into the
    scan, so a batch costs what has landed since and not the whole history.
    ``max_files`` caps a batch when a backlog has built up.
    """

    LOG_SCHEMA = "file_name STRING, batch BIGINT, upto BIGINT"
    DATA_SCHEMA = ("line_id BIGINT, file_name STRING, line_no INT, user_id BIGINT, "
                   "movie_id BIGINT, rating INT, rated_at BIGINT, batch BIGINT")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/loaded_files"

    def loaded_files(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.log_path, self.LOG_SCHEMA)

    def _progress(self) -> tuple[int, int | None]:
        """The number of recorded batches, and the line id up to which everything is loaded."""
        logged = self.loaded_files()
        last, upto = (None, None) if logged is None else logged.agg(F.max("batch"), F.max("upto")).first()
        return (0 if last is None else int(last) + 1), upto

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """Lines that landed after all loaded ones."""
        upto = self._progress()[1]
        return lines if upto is None else lines.where(F.col("line_id") > upto)

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Ratings file names in ``lines`` not yet recorded, with the line ids
        of their first (their arrival order) and last landed line."""
        files = (self.new_lines(lines).where(F.col("file_name").startswith("ratings_"))
                 .groupBy("file_name").agg(F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id")))
        logged = self.loaded_files()
        if logged is not None:
            files = files.join(logged.select("file_name"), "file_name", "left_anti")
        return files

    def load_batch(self, lines: DataFrame, max_files: int | None = None,
                   hook: Hook | None = None) -> int:
        """Load the pending files (at most ``max_files``, oldest first) as one
        batch and return how many files it held.

        The batch's file list is written first as a manifest, so the data and
        the log entry of the batch are derived from the same list even if
        more files land meanwhile.
        """
        batch = self._progress()[0]
        manifest_path = f"{self.root}/manifests/batch={batch}"
        self.pending_files(lines).write.mode("overwrite").parquet(manifest_path)
        pending = self.spark.read.schema(
            "file_name STRING, first_line_id BIGINT, last_line_id BIGINT").parquet(manifest_path)
        manifest = pending if max_files is None else pending.orderBy("first_line_id", "file_name").limit(max_files)
        n = manifest.count()
        if n == 0:
            return 0
        left = pending.join(manifest, "file_name", "left_anti").agg(F.min("first_line_id")).first()[0]
        upto = pending.agg(F.max("last_line_id")).first()[0] if left is None else left - 1
        rows = parse_rating_lines(self.new_lines(lines).join(manifest, "file_name", "left_semi"))
        first_landing = Window.partitionBy("file_name", "line_no").orderBy("line_id")
        rows = (rows.withColumn("_copy", F.row_number().over(first_landing))
                .where(F.col("_copy") == 1).drop("_copy"))
        rows.write.mode("overwrite").parquet(f"{self.data_path}/batch={batch}")
        if hook is not None:
            hook("data_written")
        (manifest.select("file_name", F.lit(batch).cast("bigint").alias("batch"), F.lit(upto).cast("bigint").alias("upto"))
         .write.mode("append").parquet(self.log_path))
        log.info("batch %d loaded %d files", batch, n)
        return n

    def load_all(self, lines: DataFrame, max_files: int | None = None,
                 hook: Hook | None = None) -> int:
        """Load batches until no file is pending; return the files loaded."""
        total = 0
        while True:
            n = self.load_batch(lines, max_files, hook)
            total += n
            if n == 0 or max_files is None:
                return total

    def table(self) -> DataFrame:
        """The rows of all recorded batches."""
        data = _read_or_none(self.spark, self.data_path, self.DATA_SCHEMA)
        if data is None:
            return self.spark.createDataFrame([], self.DATA_SCHEMA)
        return data.where(F.col("batch") < self._progress()[0])


STATS_SCHEMA = ("movie_id BIGINT, rating_count BIGINT, rating_sum BIGINT, "
                "min_rating INT, max_rating INT")


def partial_movie_stats(ratings: DataFrame) -> DataFrame:
    """Mergeable statistics per movie: count, sum, min and max of non-null
    ratings (repeats and out-of-range values count)."""
    return (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.sum("rating").alias("rating_sum"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def merge_movie_stats(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Combine two statistics tables by movie: existing movies are updated,
    new ones inserted. Counts and sums add, min and max combine."""
    a, b = current.alias("a"), increment.alias("b")
    zero = F.lit(0).cast("bigint")
    return a.join(b, "movie_id", "full_outer").select(
        "movie_id",
        (F.coalesce(F.col("a.rating_count"), zero)
         + F.coalesce(F.col("b.rating_count"), zero)).alias("rating_count"),
        (F.coalesce(F.col("a.rating_sum"), zero)
         + F.coalesce(F.col("b.rating_sum"), zero)).alias("rating_sum"),
        F.least(F.col("a.min_rating"), F.col("b.min_rating")).alias("min_rating"),
        F.greatest(F.col("a.max_rating"), F.col("b.max_rating")).alias("max_rating"))


class MovieStatsTable:
    """A per-movie statistics table maintained by merging increments.

    Each merge writes a new snapshot ``snapshots/version=<n>`` and then
    records ``(increment_id, version)`` in ``increments/``; the current table
    is the snapshot of the highest recorded version. Merging an increment
    whose id is already recorded changes nothing, and a merge stopped before
    its record is written is redone under the same version number.
    """

    LOG_SCHEMA = "increment_id STRING, version BIGINT"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/increments"

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.log_path, self.LOG_SCHEMA)

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshots/version={version}"

    def current_version(self) -> int | None:
        logged = self._log()
        if logged is None:
            return None
        v = logged.agg(F.max("version")).first()[0]
        return None if v is None else int(v)

    def applied(self, increment_id: str) -> bool:
        logged = self._log()
        return logged is not None and not logged.where(
            F.col("increment_id") == increment_id).isEmpty()

    def snapshot(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], STATS_SCHEMA)
        return self.spark.read.schema(STATS_SCHEMA).parquet(self._snapshot_path(version))

    def merge(self, ratings: DataFrame, increment_id: str, hook: Hook | None = None) -> bool:
        """Merge the statistics of ``ratings`` under ``increment_id``; return
        False when that increment was merged before."""
        if self.applied(increment_id):
            log.info("increment %s already merged", increment_id)
            return False
        version = self.current_version()
        new_version = 0 if version is None else version + 1
        merged = merge_movie_stats(self.snapshot(), partial_movie_stats(ratings))
        merged.write.mode("overwrite").parquet(self._snapshot_path(new_version))
        if hook is not None:
            hook("snapshot_written")
        (self.spark.createDataFrame([(increment_id, new_version)], self.LOG_SCHEMA)
         .write.mode("append").parquet(self.log_path))
        return True

    def table(self) -> DataFrame:
        """The current statistics with the mean rating."""
        return self.snapshot().withColumn(
            "avg_rating", F.col("rating_sum") / F.col("rating_count"))
