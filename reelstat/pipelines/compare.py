"""What two runs of the ratings job published differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.pipelines.concurrency import run_together
from reelstat.pipelines.jobs import RATINGS_JOB_OUTPUTS, written_datasets
from reelstat.sinks.writers import dataset_path, read_by_format
from reelstat.sources.files import MOVIES_TEXT_SCHEMA


def row_differences(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other: ``row``, ``removed`` and ``added``.

    Rows are equal if all their columns are, with null equal to null. Copies
    are counted within each task before the rows of both tables meet.
    """
    side = lambda table, name: table.select(F.struct(*later.columns).alias("row"), F.lit(name).alias("side"))
    count = lambda name: F.count_if(F.col("side") == name)
    both = side(earlier, "earlier").unionAll(side(later, "later")).groupBy("row").agg(
        (count("later") - count("earlier")).alias("more")).where("more <> 0")
    return both.select("row", F.greatest(-F.col("more"), F.lit(0)).alias("removed"), F.greatest("more", F.lit(0)).alias("added"))


def compare_runs(spark: SparkSession, earlier_root: str, later_root: str, path: str) -> DataFrame:
    """Compare the datasets stored under two output roots of the ratings job.

    The differing rows of each dataset are written to ``<path>/<format>/<dataset>``.
    Returns per dataset and format unchanged_rows, removed_rows and added_rows.
    """
    schemas = {"ori_movies": MOVIES_TEXT_SCHEMA}

    def write(name: str, fmt: str) -> None:
        earlier, later = (read_by_format(spark, dataset_path(root, name, fmt), fmt, schemas.get(name) if fmt == "csv" else None)
                          for root in (earlier_root, later_root))
        row_differences(earlier, later).write.mode("overwrite").parquet(f"{path}/{fmt}/{name}")

    run_together([lambda name=name, fmt=fmt: write(name, fmt) for name, fmt in RATINGS_JOB_OUTPUTS])
    found = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{path}/{fmt}/{name}").agg(
            F.coalesce(F.sum("removed"), F.lit(0)).alias("removed_rows"), F.coalesce(F.sum("added"), F.lit(0)).alias("added_rows")
        ).select(F.lit(name).alias("dataset"), F.lit(fmt).alias("format"), "removed_rows", "added_rows")
        for name, fmt in RATINGS_JOB_OUTPUTS])
    return written_datasets(spark, earlier_root, schemas).join(found, ["dataset", "format"]).select(
        "dataset", "format", (F.col("row_count") - F.col("removed_rows")).alias("unchanged_rows"), "removed_rows", "added_rows")
