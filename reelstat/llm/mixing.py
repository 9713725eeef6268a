"""Mix sources to target weights by hash thresholds.

Every document draws a number from a hash of its id and text. A source is
taken whole as often as its target allows, and once more for the documents
whose draw lies below the source's threshold. The threshold is found without
sorting: sizes are summed per source and range of draws, the range in which
the budget ends is found, and only that range is summed again more finely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.llm.text import free_name, word_count

#: Draws are whole numbers below 2 ** (LEVELS * LEVEL_BITS).
LEVELS, LEVEL_BITS = 5, 12
#: Tables with a row per source go to all tasks if they have at most so many.
MOST_SENT = 20_000


def draw_of(*columns: str, seed: int = 0) -> Column:
    """A repeatable draw from the values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float,
                   repeats: float) -> DataFrame:
    """Per source: source_size and target, from rows with source and size.

    The sources, in code-point order with null last, take the weights in turn
    and share ``budget`` times all sizes by weight. No target exceeds
    ``repeats`` times its source's size; what is above goes to the others by
    weight, again until none is above. If all are at that limit, the mix is
    smaller than the budget.
    """
    everything = Window.partitionBy()
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    # The sources that reach their limit are those with the least size for
    # their weight; the first whose share stays under it ends them.
    fullness = F.col("source_size") / F.col("weight")
    before = Window.orderBy(fullness, F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    full_size = F.coalesce(F.sum("source_size").over(before), F.lit(0))
    full_weight = F.coalesce(F.sum("weight").over(before), F.lit(0))
    rate = (budget * F.sum("source_size").over(everything) - repeats * full_size) / (
        F.sum("weight").over(everything) - full_weight)
    rated = weighted.withColumn("rate", rate).withColumn(
        "turn", F.row_number().over(Window.orderBy(fullness, F.asc_nulls_last("source"))))
    rated = rated.withColumn("rate", F.min(F.when(
        F.col("rate") <= repeats * fullness, F.struct("turn", "rate"))).over(everything)["rate"])
    limit = (F.col("source_size") * repeats).cast("double")
    share = F.coalesce(F.col("rate") * F.col("weight"), limit)
    return rated.select("source", "source_size", F.least(share, limit).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target: ``whole`` (full passes), ``cut`` and ``last``.

    Documents that draw less than ``cut``, or exactly ``last``, are taken once
    more. ``sizes`` has source, size and draw. The first number leaves less of
    the budget than the next document holds; ``last`` is the document that
    comes nearest to what is left, or null. Documents that are equal in id and
    text draw the same number and are taken together.
    """
    # Joined by source, the documents of a large one would all go to one task.
    few = sizes.select("source").distinct().limit(MOST_SENT + 1).count() <= MOST_SENT
    sent = F.broadcast if few else lambda per_source: per_source
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = targets.withColumn("whole", F.coalesce(passes, F.lit(0)))
    # "cut" is at first the start of the range in which the budget ends.
    state = targets.select("source", F.lit(0).cast("long").alias("cut"), (
        F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    for level in range(1, LEVELS + 1):
        below = (LEVELS - level) * LEVEL_BITS
        ranges = sizes.alias("d").join(sent(state.alias("t")), F.expr("d.source <=> t.source")).where(
            (F.col("draw") >= F.col("cut")) & (F.col("draw") < F.col("cut") + (1 << below + LEVEL_BITS))
        ).groupBy("t.source", "rest", F.shiftright("draw", below).alias("range")).agg(
            F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        ends = ranges.withColumn("upto", upto).where("upto > rest").groupBy("source").agg(
            F.min(F.struct("range", "size", "upto", "rest")).alias("end"))
        rest = F.col("end.rest") - (F.col("end.upto") - F.col("end.size"))
        cut = F.shiftleft("end.range", below)
        state = ends.select("source", cut.alias("cut"), rest.alias("rest"))
    # What is left is less than the next document; the one that fits it best fills it.
    misfit = F.abs(F.col("size") - F.col("rest"))
    last = sizes.alias("d").join(sent(state.alias("t")), F.expr("d.source <=> t.source")).where(
        F.col("draw") >= F.col("cut")).groupBy("t.source", "cut").agg(
        F.min(F.when(misfit < F.col("rest"), F.struct(misfit.alias("misfit"), "draw"))).alias("last"))
    return sent(targets.alias("t").join(last.alias("s"), F.expr("t.source <=> s.source"), "left").select(
        "t.source", "source_size", "target", "whole", "cut", F.col("last.draw").alias("last")))


def _copies(draw: Column, prefix: str, repeats: float) -> Column:
    """How often a document of this draw is taken, from the row of its source's threshold."""
    whole, cut, last = (F.col(f"{prefix}.{name}") for name in ("whole", "cut", "last"))
    again = F.coalesce((draw < cut) | (draw == last), draw < cut, F.lit(False))
    return F.least(whole + again.cast("long"), F.lit(math.ceil(repeats)).cast("long"))


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), budget: float = 1.5,
        repeats: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 0) -> DataFrame:
    """Per document: id, source, size, source_size, target and copies.

    ``size`` is the number of words of the text (null: 0), ``copies`` how
    often the mix takes the document: never more than ``repeats`` rounded up.
    Null sources form a source of their own. A source without words has the
    target 0 and no copies. Rows that are equal in id and text are taken
    alike. The same input and seed give the same mix, however the rows are
    partitioned.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        draw_of(id_col, text_col, seed=seed).alias("draw")).checkpoint()
    cuts = thresholds(sizes, source_targets(sizes, weights, budget, repeats))
    copies = _copies(F.col("draw"), "t", repeats)
    return sizes.alias("d").join(cuts.alias("t"), F.expr("d.source <=> t.source"), "left").select(
        F.col("id").alias(id_col), F.col("d.source").alias(source_col), "size",
        "source_size", "target", copies.alias("copies"), "draw")


def take_mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), budget: float = 1.5,
             repeats: float = 2.0, text_col: str = "text", id_col: str = "doc_id",
             source_col: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix, all columns kept, a row for each time one is taken."""
    name = free_name("_mix", docs)
    sizes = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        draw_of(id_col, text_col, seed=seed).alias("draw")).checkpoint()
    cuts = thresholds(sizes, source_targets(sizes, weights, budget, repeats)).select(
        F.struct("source", "whole", "cut", "last").alias(name))
    copies = _copies(draw_of(id_col, text_col, seed=seed), name, repeats)
    joined = docs.join(cuts, docs[source_col].eqNullSafe(F.col(f"{name}.source")))
    return joined.withColumn(name, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop(name)
