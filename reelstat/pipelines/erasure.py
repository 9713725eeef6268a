"""Forgetting users: their rows leave every dataset that the ratings job published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.pipelines.changes import ChangeLog, Hook
from reelstat.pipelines.concurrency import run_together
from reelstat.pipelines.jobs import RATINGS_JOB_OUTPUTS, written_datasets
from reelstat.plans.catalogue import STATS_COLUMNS, rated, rating_stats_per_movie
from reelstat.sinks.writers import count_rows, dataset_path, write_parquet
from reelstat.sources.files import MOVIES_TEXT_SCHEMA

# Datasets that hold users or count their ratings, and the order of their rows.
ROW_ORDER = {
    "ori_ratings": [],
    "ori_users": [],
    "movies_stats": ["movie_id"],
    "user_top_movies": ["user_id", "rating_number"],
}
RESULTS = ["min_rating", "max_rating", "avg_rating"]


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of other users; rows without ``user_id`` stay."""
    return rows.join(users, "user_id", "left_anti")


def updated_stats(stats: DataFrame, ratings: DataFrame, kept: DataFrame, users: DataFrame) -> DataFrame:
    """The movie statistics without the ratings of ``users``, with ``changed`` for rows that differ.

    Only movies that these users rated are computed anew, from the ``kept``
    ratings; those without any other rating get null statistics.
    """
    touched = rated(ratings).join(users, "user_id", "left_semi").select("movie_id").distinct()
    anew = touched.join(rating_stats_per_movie(kept.join(touched, "movie_id", "left_semi")), "movie_id", "left")
    both = stats.join(anew.select("movie_id", F.struct(*RESULTS).alias("anew")), "movie_id", "left")
    changed = F.lit(False)
    for name in RESULTS:
        changed |= ~F.col(name).eqNullSafe(F.col("anew")[name])
    new = [F.when(F.col("anew").isNull(), F.col(c)).otherwise(F.col("anew")[c]).alias(c) if c in RESULTS else F.col(c)
           for c in STATS_COLUMNS]
    return both.select(*new, (F.col("anew").isNotNull() & changed).alias("changed"))


class UserErasure:
    """Erases users from the datasets under ``output_root``.

    All new contents are staged before the first dataset is overwritten, so a
    stop leaves either the old datasets or a change that the next call, or
    :meth:`resume`, completes. Each user's top movies depend on that user's
    ratings alone, so nobody else's are computed again. Datasets that hold none
    of the users are not rewritten.
    """

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = spark
        self.root = output_root.rstrip("/")
        self.changes = ChangeLog(spark, f"{self.root}/erasures", self._publish)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(dataset_path(self.root, name, "parquet"))

    def _staged(self, name: str) -> str:
        return f"{self.changes.staged}/{name}"

    def _stage(self, users: DataFrame) -> None:
        users = users.where("user_id IS NOT NULL").select("user_id").distinct()
        lists = ["ori_ratings", "ori_users", "user_top_movies"]
        run_together([lambda name=name: write_parquet(without_users(self._read(name), users), self._staged(name))
                      for name in lists])
        ratings, kept = self._read("ori_ratings"), self.spark.read.parquet(self._staged("ori_ratings"))
        write_parquet(updated_stats(self._read("movies_stats"), ratings, kept, users), self._staged("movies_stats"))
        before = {(r.dataset, r.format): r.row_count for r in self._counts().collect()}
        changed = count_rows(self.spark.read.parquet(self._staged("movies_stats")).where("changed"))
        left = {name: count_rows(self.spark.read.parquet(self._staged(name))) for name in lists}
        report = [(name, fmt, before[name, fmt], changed if name == "movies_stats" else 0,
                   bool(changed) if name == "movies_stats" else left.get(name, before[name, fmt]) < before[name, fmt])
                  for name, fmt in RATINGS_JOB_OUTPUTS]
        write_parquet(self.spark.createDataFrame(
            report, "dataset STRING, format STRING, rows_before BIGINT, rows_changed BIGINT, rewrite BOOLEAN").coalesce(1),
            self._staged("report"))

    def _counts(self) -> DataFrame:
        return written_datasets(self.spark, self.root, {"ori_movies": MOVIES_TEXT_SCHEMA})

    def _publish(self) -> None:
        def overwrite(name: str) -> None:
            rows = self.spark.read.parquet(self._staged(name)).drop("changed")
            if ROW_ORDER[name]:
                rows = rows.orderBy(*map(F.asc_nulls_last, ROW_ORDER[name]))
            write_parquet(rows, dataset_path(self.root, name, "parquet"))

        changed = self.spark.read.parquet(self._staged("report")).where("rewrite").collect()
        run_together([lambda name=r.dataset: overwrite(name) for r in changed])

    def resume(self) -> bool:
        """Complete an erasure that stopped while it was published; tell whether there was one."""
        return self.changes.resume() is not None

    def erase(self, users: DataFrame, hook: Hook | None = None) -> DataFrame:
        """Remove all rows whose ``user_id`` is in ``users`` and bring both results up to date.

        Returns per dataset and format rows_before, rows_after (read back) and
        rows_changed (statistics that differ).
        """
        self.changes.run(str(uuid.uuid4()), lambda: self._stage(users), hook)
        for name in ROW_ORDER:  # the staged copies have served their purpose
            write_parquet(self.spark.createDataFrame([], self._read(name).schema), self._staged(name))
        report = self.spark.read.parquet(self._staged("report"))
        after = self._counts().select("dataset", "format", F.col("row_count").alias("rows_after"))
        return report.join(after, ["dataset", "format"]).select(
            "dataset", "format", "rows_before", "rows_after", "rows_changed")
