"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(edges: DataFrame, strict: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    strict: link the larger neighbours only, else the smaller ones and the node.
    """
    both = edges if not strict else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if strict:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Every linked node ``a`` but each component's smallest, with that smallest node as ``b``.

    ``edges`` has the integer columns a and b, in any direction; loops,
    repeats and nulls are ignored. Rounds end when the links no longer change,
    after a number that grows with the logarithm of the nodes. Each round is
    written to the checkpoint folder, so a lost executor repeats one round at
    most.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _smallest_neighbour(_smallest_neighbour(edges, True), False).checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges
        state = seen
