"""What each of several document filters removes, in every order and in fair shares.

Rows are counted by the combination of filters that they fail. From that comes
the number removed by every coalition of filters, and from those the effect of
each step of each order and each filter's Shapley value.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CAPITALS = string.ascii_uppercase.encode()
_MARKS = b"#$%&*|"


def text_failures(text: str) -> int:
    """Which filters of a text alone it fails: bits 0 to 3 for A to D.

    A: fewer than 50 words. B: fewer than 65 % of the words are distinct.
    C: more than 5 % of the characters are capitals A-Z. D: a character of
    ``#$%&*|`` occurs. Words are separated by spaces and ASCII controls 9 to 13.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * len(text)) << 2
            | (len(data.translate(None, _MARKS)) < len(data)) << 3)


def with_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the text by ``failed``, the filters A to E that it fails as bits 0 to 4.

    E: an equal text has a smaller id. Null texts count as empty. Of rows that
    repeat an id none fails E for the others' sake, and rows without id fail E
    if any row with an id has the same text.
    """
    rows = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).drop(text_col)
    names = [c for c in rows.columns if c != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for text in batch.column("_text"):
                text = text.as_py()
                failed.append(text_failures(text))
                digests.append(hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(failed, pa.int32()),
                                              pa.array(digests, pa.binary())], [*names, "_failed", "_digest"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    # Texts are read once; both sides of the join below take the digests from here.
    read = rows.mapInArrow(run, f"{kinds}, _failed int, _digest binary").checkpoint()
    first = read.groupBy("_digest").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where(
        "_n > 1").drop("_n").checkpoint()  # as a table of its own, it lets Spark split the join at frequent texts
    repeated = F.coalesce(F.col(id_col) > F.col("_first"), F.col(id_col).isNull() & F.col("_first").isNotNull())
    return read.join(first, "_digest", "left").select(
        *[F.col(f"`{c}`") for c in names], F.col("_failed").bitwiseOR(F.when(repeated, 16).otherwise(0)).alias("failed"))


def shapley_matrix(n: int) -> list[list[Fraction]]:
    """Rows of weights that make each of ``n`` players' Shapley value from the worth of all coalitions.

    The values are the least-squares fit of an additive game to the worth of
    each coalition, weighted by the Shapley kernel, under the constraint that
    they add up to the worth of all players. The normal equations with their
    Lagrange multiplier are solved exactly, for each coalition's worth at once.
    """
    full = (1 << n) - 1
    kernel = [Fraction(n - 1, comb(n, k) * k * (n - k)) if 0 < k < n else Fraction(0)
              for k in (s.bit_count() for s in range(full + 1))]
    has = lambda s, i: s >> i & 1
    rows = [[sum(kernel[s] for s in range(full + 1) if has(s, i) and has(s, j)) for j in range(n)] + [Fraction(1)]
            + [kernel[s] * has(s, i) for s in range(full + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == full) for s in range(full + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[n + 1:] for row in rows[:n]]


def audit(rows: DataFrame, filters: str = "ABCDE", part_col: str = "part", failed_col: str = "failed",
          marks: dict[str, str] | None = None) -> DataFrame:
    """The effect of each filter at each step of every order, per part.

    ``failed_col`` has the filters that a row fails as bits, in the order of
    the letters in ``filters``. ``marks`` names boolean columns whose rows are
    counted when removed, with the names of those counts.

    Returns part, filter_order, step and, for the step's filter: kept (rows
    left afterwards), removed (by it, here), redundant (failing it, but removed
    before), unique_fails (failing it only), the counts of marks, and shapley
    (removed, summed over all orders). An empty table gives no rows.
    """
    n, marks = len(filters), marks or {}
    counts = {"removed": F.lit(True)} | {name: F.coalesce(F.col(mark), F.lit(False)) for mark, name in marks.items()}
    kinds = rows.groupBy(F.col(part_col).alias("part"), F.col(failed_col).alias("failed")).agg(
        *[F.count_if(mark).alias(name) for name, mark in counts.items()])
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    coalitions = kinds.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))).alias("coalition")).groupBy(
        "part", "coalition").agg(F.sum("removed").alias("total"),
                                 *[F.sum(F.when(hit, F.col(name)).otherwise(0)).alias(name) for name in counts])
    # Per part, what each coalition removes, in the order of the coalitions' bits.
    parts = coalitions.groupBy("part").agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("coalition", *counts))).alias("by"))

    # Summed over all orders, the weights of the Shapley values are whole numbers.
    weights = F.array(*[F.array(*[F.lit(int(w * factorial(n))) for w in row]) for row in shapley_matrix(n)])
    bits = F.array(*[F.lit(1 << i) for i in range(n)])
    place = lambda letter: F.instr(F.lit(filters), letter) - 1
    steps = parts.select("*", F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)])).alias("filter_order"))
    steps = steps.select("*", F.split("filter_order", "").alias("letters"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    steps = steps.withColumn("filter", place(F.get("letters", F.col("step") - 1))).withColumn(
        "before", F.aggregate(F.slice("letters", F.lit(1), F.col("step") - 1), F.lit(0),
                              lambda taken, letter: taken + F.get(bits, place(letter))))
    own = F.get(bits, F.col("filter"))
    removed_by = lambda coalition, name="removed": F.get("by", coalition)[name]
    after = F.col("before") + own
    alone = removed_by(own)
    here = removed_by(after) - removed_by(F.col("before"))
    fair = F.aggregate(F.zip_with("by", F.get(weights, F.col("filter")), lambda c, w: c["removed"] * w),
                       F.lit(0).cast("long"), lambda total, part: total + part)
    full = F.lit((1 << n) - 1)
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - removed_by(after)).alias("kept"), here.alias("removed"),
        (alone - here).alias("redundant"), (removed_by(full) - removed_by(full - own)).alias("unique_fails"),
        *[(removed_by(after, name) - removed_by(F.col("before"), name)).alias(name) for name in marks.values()],
        fair.alias("shapley"))
