"""Ordered scans over each key's timeline, split into time buckets.

A window partitioned by user alone sends each user's whole history to one
task; a single automated account can hold a large share of all rows. These
operators instead partition by (key, time bucket): each bucket is scanned
locally, and the only value that crosses bucket borders - the last time (or
last session start) of the previous non-empty bucket - comes from a small
per-bucket table scanned per key. The result is exact for any bucket size;
the bucket size only bounds how much of one key a task sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

DEFAULT_BUCKET_SECONDS = 3600


def _bucketed(df: DataFrame, key: str, time: str, bucket_seconds: int) -> DataFrame:
    return (df.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_seconds)))
            .repartition(key, "_bucket"))


def _carry_from_previous_buckets(per_bucket: DataFrame, key: str, value: str,
                                 name: str) -> DataFrame:
    """For each (key, bucket), the largest ``value`` of the key's earlier
    buckets (values grow with time, so that is the latest one)."""
    w = (Window.partitionBy(key).orderBy("_bucket")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per_bucket.select(key, "_bucket", F.max(value).over(w).alias(name))


def _with_previous(rows: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """Bucketed rows (``_bucket`` present, partitioned by key and bucket)
    with the previous time in the key's order; keeps the partitioning."""
    local = rows.withColumn(
        "_prev_local",
        F.lag(time).over(Window.partitionBy(key, "_bucket").orderBy(time)))
    per_bucket = rows.groupBy(key, "_bucket").agg(_latest(rows, time).alias("_bucket_last"))
    carry = _carry_from_previous_buckets(per_bucket, key, "_bucket_last", "_carry")
    return (local.join(carry, [key, "_bucket"], "left")
            .withColumn(name, F.coalesce("_prev_local", "_carry"))
            .drop("_prev_local", "_carry"))


def _latest(rows: DataFrame, time: str) -> Column:
    """The largest ``time``, taken from whole rows.

    The per-bucket table needs only a few columns. Asking for the others too
    lets it read the shuffled rows that the main branch has, instead of
    scanning and shuffling the input a second time with fewer columns.
    """
    others = [f.name for f in rows.schema if isinstance(f.dataType, AtomicType) and f.name not in (time, "_start", "_start_local")]
    return F.max(F.struct(time, *others))[time]


def _timeline_rows(df: DataFrame, key: str, time: str, bucket_seconds: int) -> DataFrame:
    return _bucketed(df.where(F.col(key).isNotNull() & F.col(time).isNotNull()),
                     key, time, bucket_seconds)


def previous_time(df: DataFrame, key: str, time: str, name: str = "prev_time",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each row with the ``time`` of the row just before it in its key's
    ascending time order (null for the key's first row).

    Rows sharing a time are consecutive, so after the first of them the
    previous time equals their own; the multiset of results does not depend
    on how ties are ordered. Rows with a null key or time are dropped.
    """
    rows = _timeline_rows(df, key, time, bucket_seconds)
    return _with_previous(rows, key, time, name).drop("_bucket")


def sessionize(df: DataFrame, key: str, time: str, max_gap: int,
               name: str = "session_start",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each row with the start time of its session: a key's session starts at
    its first row and at every row more than ``max_gap`` after the previous
    row; a gap of exactly ``max_gap`` stays in the session. Rows with a null
    key or time are dropped.

    One pass over each (key, bucket) finds the session starts inside the
    bucket; whether a bucket's first row starts a session, and the latest
    start before the bucket, come from a per-bucket table scanned per key.
    The raw rows are shuffled once and joined once.
    """
    rows = _timeline_rows(df, key, time, bucket_seconds)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time)
    prev = F.lag(time).over(in_bucket)
    # Starts inside the bucket; the bucket's first row is decided below.
    local = rows.withColumn(
        "_start", F.when(prev.isNotNull() & ((F.col(time) - prev) > max_gap), F.col(time)))
    # A range frame takes in every row of the same time, so tied rows agree.
    local = local.withColumn(
        "_start_local",
        F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, 0)))
    per_bucket = local.groupBy(key, "_bucket").agg(
        F.min(time).alias("_first"), _latest(local, time).alias("_last"),
        F.max("_start").alias("_inner_start"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_key)
    per_bucket = per_bucket.withColumn(
        "_first_start",
        F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > max_gap), F.col("_first")))
    per_bucket = per_bucket.withColumn(
        "_carry",
        F.max(F.greatest("_first_start", "_inner_start"))
        .over(by_key.rowsBetween(Window.unboundedPreceding, -1)))
    carry = per_bucket.select(key, "_bucket", "_first_start", "_carry")
    return (local.join(carry, [key, "_bucket"], "left")
            .withColumn(name, F.greatest("_start_local", "_first_start", "_carry"))
            .drop("_start", "_start_local", "_first_start", "_carry", "_bucket"))


def sequence_numbers(df: DataFrame, key: str, time: str, tiebreak: list,
                     name: str = "sequence",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each key's rows 1, 2, 3... in ascending time (null times last),
    ties broken by ``tiebreak``; tied rows still get distinct numbers.

    Rows are numbered inside their (key, bucket) and offset by the number of
    the key's rows in earlier buckets, a running sum over a small per-bucket
    table. Null keys form one group; null times form the last bucket.
    """
    rows = (df.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_seconds)))
            .repartition(key, "_bucket"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(
        F.col(time).asc_nulls_last(), *tiebreak)
    local = rows.withColumn("_local", F.row_number().over(in_bucket))
    per_bucket = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(
        F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = local[key].eqNullSafe(carry["_k"]) & local["_bucket"].eqNullSafe(carry["_b"])
    return (local.join(carry, cond, "left")
            .withColumn(name, (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_local", "_before", "_bucket", "_k", "_b"))
