"""What was known about a key at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.sequences import DEFAULT_BUCKET_SECONDS

# A key with more rows is not left to one task.
ROWS_PER_KEY = 1_000_000


def totals_before(rows: DataFrame, key: str, asked_at: Column, known_at: Column, value: Column,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each ``key`` and time asked for: the rows of that key known before then.

    Times are whole seconds. A row asks at ``asked_at`` and becomes known at
    ``known_at``; rows known in the very second asked for don't count. Returns
    one row per distinct key and ``asked_at``: both, ``n`` (rows known) and
    ``total`` (the sum of their ``value``, 0 without any). Rows must have a
    key, both times and a value.

    Rows are reduced to one per key and second before they are shuffled. Each
    (key, time bucket) adds up its own seconds; what the key had before the
    bucket comes from a table with one row per bucket, so no task scans all
    rows of a frequent key.
    """
    number = lambda x: F.lit(x).cast("bigint")
    moment = lambda at, asked, n, total: F.struct(
        at.cast("bigint").alias("at"), F.lit(asked).alias("asked"), number(n).alias("n"), total.cast("bigint").alias("total"))
    seconds = (rows.select(F.col(key), F.explode(F.array(
                   moment(asked_at, True, 0, number(0)), moment(known_at, False, 1, value))).alias("m"))
               .groupBy(key, "m.at").agg(F.bool_or("m.asked").alias("asked"), F.sum("m.n").alias("n"), F.sum("m.total").alias("total"))
               .withColumn("bucket", F.floor(F.col("at") / F.lit(bucket_seconds)))
               .where("bucket IS NOT NULL").repartition(key, "bucket"))
    earlier = lambda name, window: F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), number(0))
    in_bucket, of_key = Window.partitionBy(key, "bucket").orderBy("at"), Window.partitionBy(key).orderBy("bucket")
    local = seconds.select(key, "bucket", "at", "asked", earlier("n", in_bucket).alias("n"), earlier("total", in_bucket).alias("total"))
    # With the same columns and filter, both branches share one scan and its shuffles.
    known = lambda name: F.sum(F.when(F.col("asked").isNotNull() & F.col("at").isNotNull(), F.col(name))).alias(name)
    carried = seconds.groupBy(key, "bucket").agg(known("n"), known("total")).select(
        key, "bucket", earlier("n", of_key).alias("n_before"), earlier("total", of_key).alias("total_before"))
    return local.where("asked").join(carried, [key, "bucket"]).select(
        key, F.col("at").alias("asked_at"), (F.col("n") + F.col("n_before")).alias("n"),
        (F.col("total") + F.col("total_before")).alias("total"))


def with_totals_before(rows: DataFrame, key: str, asked_at: str, known_at: str, value: str,
                       n: str, total: str, rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """``rows`` with ``n`` and ``total`` of ``totals_before`` as further columns.

    A row is shuffled with its other columns and once more as what becomes
    known, so nothing is joined to it afterwards. Only keys with more than
    ``rows_per_key`` rows, of which there are few, get their totals by time bucket.
    """
    keys = [r[0] for r in rows.groupBy(key).count().where(F.col("count") > rows_per_key).select(key).collect()]
    frequent = F.col(key).isin(keys)
    others = [c for c in rows.columns if c != key]
    moment = lambda at, known, row: F.struct(
        F.col(at).cast("bigint").alias("at"), known.cast("bigint").alias("known"), row.alias("row"))
    row = F.struct(*others)
    kind = rows.select(row.alias("row")).schema["row"].dataType
    before = Window.partitionBy(key).orderBy("m.at").rangeBetween(Window.unboundedPreceding, -1)
    few = (rows.where(~frequent)
           .select(key, F.explode(F.array(moment(asked_at, F.lit(None), row), moment(known_at, F.col(value), F.lit(None).cast(kind)))).alias("m"))
           .select(key, "m.row", F.count("m.known").over(before).alias(n), F.coalesce(F.sum("m.known").over(before), F.lit(0)).alias(total))
           .where("row IS NOT NULL").select(key, "row.*", n, total))
    if not keys:
        return few.select(*rows.columns, n, total)
    many = rows.where(frequent)
    known = totals_before(many, key, F.col(asked_at), F.col(known_at), F.col(value)).select(
        key, F.col("asked_at").alias(asked_at), F.col("n").alias(n), F.col("total").alias(total))
    return few.select(*rows.columns, n, total).unionByName(many.join(known, [key, asked_at]))
