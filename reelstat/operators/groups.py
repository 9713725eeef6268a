"""Groups of ids that are connected over shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import shared_root


def connected_ids(rows: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """The smallest id that each id is connected to, as ``group_id``.

    Two ids are connected if they have a row with equal ``keys`` each, or are
    both connected to a third one. Only ids that share a key are returned; all
    others are alone. Rows with a null id or key are ignored.

    Every id starts as its own group and takes the smallest group that any of
    its keys leads to. The group that it leaves hears of the new one as well,
    and each group is replaced by the group of its own smallest id, so chains
    of ids shrink by a multiple in each round. Rounds end when nothing changes.
    Each is checkpointed, so a lost executor repeats one round at most.
    """
    shared_root(rows.sparkSession)
    links = rows.select(F.col(id_col).alias("id"), *keys).dropna().select("id", F.struct(*keys).alias("value")).distinct()
    shared = links.groupBy("value").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("first")).where("ids > 1")
    # A value is replaced by a short key: the smallest id that has it, with its hashes.
    shared = shared.select("value", F.struct("first", F.xxhash64("value"), F.hash("value")).alias("key"))
    links = links.join(shared, "value").select("id", "key").checkpoint()
    groups = links.groupBy("id").agg(F.min("key.first").alias("group_id")).checkpoint()
    total = None
    while True:
        nearest = links.join(groups, "id").groupBy("key").agg(F.min("group_id").alias("near"))
        found = links.join(nearest, "key").groupBy("id").agg(F.min("near").alias("near")).join(groups, "id")
        offers = found.select("id", F.explode(F.array(
            F.struct(F.col("id").alias("to"), "near"), F.struct(F.col("group_id").alias("to"), "near"))).alias("offer"))
        taken = offers.groupBy(F.col("offer.to").alias("id")).agg(F.min("offer.near").alias("group_id"))
        jump = taken.select(F.col("id").alias("group_id"), F.col("group_id").alias("next"))
        groups = taken.join(jump, "group_id").select("id", F.least("group_id", "next").alias("group_id")).checkpoint()
        # Groups only ever get smaller ids, so an equal sum means no change.
        last, total = total, groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return groups
