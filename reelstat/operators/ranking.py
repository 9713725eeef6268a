"""Row numbering, top-k per group and top-n reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import shared_root


def number_rows(df: DataFrame, keys: list[str], order: list[Column],
                name: str = "row_number") -> DataFrame:
    """Number rows from 1 within each group of ``keys`` in ``order``; ties get
    distinct numbers."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """At most ``k`` first rows per group with their number; ties never widen
    the list.

    A filter on ``row_number() <= k`` is planned as a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it, so even
    a group holding a large share of all rows ships only ``k`` rows per input
    partition.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return number_rows(df, keys, order, name).where(F.col(name) <= F.lit(k))


def first_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in ``order``, without the helper number."""
    return top_k_per_group(df, keys, order, 1, "_first").drop("_first")


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` is planned as a per-partition top-n and one merge of
    n rows per partition; the rank is numbered over those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def number_all_rows(rows: DataFrame, order: list, name: str) -> DataFrame:
    """All rows with their place in ``order``, from 0, as the bigint column ``name``.

    Sorted partitions number their own rows and add the sizes of the
    partitions before them, so no task sees all rows. The rows are
    checkpointed first, so that a task that runs again can't hand out other
    places.
    """
    shared_root(rows.sparkSession)
    placed = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1)).alias("_row")).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
              .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    # One row per partition, so it can be sent everywhere.
    return placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")
