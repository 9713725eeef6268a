"""Ratings stored by month, with deliveries that rewrite only the months they belong to."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.pipelines.changes import ChangeLog, Hook
from reelstat.pipelines.datasets import PARTITIONED_RATINGS_SCHEMA, with_rating_month, write_ratings_by_month
from reelstat.sinks.writers import write_parquet, write_parquet_partitioned

MONTH = ["rated_year", "rated_month"]
ADDED_SCHEMA = "rated_year INT, rated_month STRING, added_rows BIGINT"


def in_months(months: list[tuple[int | None, str | None]]) -> Column:
    """Whether a row's partition is one of the months; the scan skips all others."""
    found = F.lit(False)
    for year in {year for year, _ in months}:
        found |= (F.col("rated_year").isNull() if year is None else
                  (F.col("rated_year") == year) & F.col("rated_month").isin([m for y, m in months if y == year]))
    return found


class MonthlyRatings:
    """A ratings dataset in ``<root>/ratings`` with a folder for each year and month.

    A delivery's months are merged with their stored rows in a staging folder
    and then replaced; the files of all other months stay untouched. Each
    delivery has an id of the sender's, and one that was added before adds
    nothing. A stop at any point is repaired by delivering again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/ratings"
        self.changes = ChangeLog(spark, f"{root.rstrip('/')}/deliveries", self._publish)

    def store(self, ratings: DataFrame) -> None:
        """Start the dataset with these ratings, replacing what it had."""
        write_ratings_by_month(self.spark, ratings, self.path)

    def table(self) -> DataFrame:
        return self.spark.read.schema(PARTITIONED_RATINGS_SCHEMA).parquet(self.path)

    def _stage(self, delivery: DataFrame) -> None:
        rows = with_rating_month(delivery)
        write_parquet(rows.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("added_rows")), f"{self.changes.staged}/added")
        months = [(r.rated_year, r.rated_month) for r in self._added().collect()]
        write_parquet_partitioned(self.table().where(in_months(months)).unionByName(rows), f"{self.changes.staged}/months", MONTH)

    def _added(self) -> DataFrame:
        try:
            return self.spark.read.schema(ADDED_SCHEMA).parquet(f"{self.changes.staged}/added")
        except AnalysisException:  # no delivery yet
            return self.spark.createDataFrame([], ADDED_SCHEMA)

    def _publish(self) -> None:
        staged = self.spark.read.schema(PARTITIONED_RATINGS_SCHEMA).parquet(f"{self.changes.staged}/months")
        write_parquet_partitioned(staged, self.path, MONTH, keep_others=True)

    def add(self, delivery: DataFrame, delivery_id: str, hook: Hook | None = None) -> bool:
        """Add the delivery's rows, repeats kept; return False if it was added before."""
        self.changes.resume(hook)
        if self.changes.published(delivery_id):
            return False
        self.changes.run(delivery_id, lambda: self._stage(delivery), hook)
        return True

    def months(self) -> DataFrame:
        """Per stored month its rows, those of the last delivery, and what that made of the month.

        state is ``new`` if all rows are from the delivery, ``extended`` if some
        are, else ``unchanged``. Ratings without a time have a month of their own.
        """
        stored = self.table().groupBy(*MONTH).agg(F.count(F.lit(1)).alias("row_count")).alias("s")
        added = self._added().alias("a")
        same = F.col("s.rated_year").eqNullSafe(F.col("a.rated_year")) & F.col("s.rated_month").eqNullSafe(F.col("a.rated_month"))
        return stored.join(added, same, "left").select(
            "s.rated_year", "s.rated_month", "row_count", F.coalesce("added_rows", F.lit(0)).alias("added_rows"),
            F.when(F.col("added_rows").isNull(), "unchanged").when(F.col("added_rows") == F.col("row_count"), "new")
            .otherwise("extended").alias("state"))
