"""Text fingerprints as invertible Bloom lookup sketches of passages.

A text is cut into passages, and each passage's digest goes into three cells
of a small table, one in each third. Two tables of equal size subtract cell by
cell, which leaves the passages that only one of the texts has. Peeling
recovers their digests: a cell with a single digest gives it away, and its
removal from the other thirds uncovers more. If digests are left that can't be
peeled, the two texts are sketched again in tables of twice the size.

A fingerprint is such a table in writing. Its size follows from the number of
passages, so texts of similar length have tables that subtract as they are,
and stored fingerprints can be compared without their texts.

Cells are rows that stay in the partition of their text, so that each step is
one aggregation without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A passage: 200 characters of a line and on to the end of the word, or what is left of the line.
PASSAGE = r"[^\n]{200}[^\s]{0,1000}|[^\n]+"
#: Texts of fewer characters also hold their short passages: 10 characters and on to the end of the word.
SHORT_TEXT, SHORT_PASSAGE = 350, r"[^\n]{10}[^\s]{0,1000}|[^\n]+"
#: Fewest cells in each third of a fingerprint.
LEAST_THIRD = 32
#: Times that each third is peeled before a table counts as failed.
ROUNDS = 4
#: Digests that one task sketches. Each takes three cells, which need far more memory than the shuffled digest.
DIGESTS_PER_TASK = 500_000


def _checked(high: Column) -> Column:
    """A 48-bit hash with 16 bits that check it."""
    return F.shiftleft(high, 16).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(0xFFFF)))


def digests(text: Column) -> Column:
    """The distinct passage digests of a text; none for null or empty text.

    A short text has few passages, and an edit may touch them all, so it is
    compared by its short passages as well.
    """
    text = F.coalesce(text, F.lit(""))
    cut = lambda passage: F.regexp_extract_all(text, F.lit(passage), F.lit(0))
    passages = F.when(F.char_length(text) < SHORT_TEXT, F.concat(cut(PASSAGE), cut(SHORT_PASSAGE))).otherwise(cut(PASSAGE))
    return F.array_distinct(F.transform(
        passages, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(F.trim(p)), 16))))


def _third(digests: str) -> Column:
    """Cells in each third of a text's table: a power of two, two to four times its digests.

    Cells without a digest take no room, so wide tables cost little and rarely fail.
    """
    bits = F.length(F.bin(F.size(digests)))
    return F.greatest(F.lit(LEAST_THIRD), F.pow(F.lit(2), bits + 1).cast("int"))


def _cell(digest: Column, part: int, third: Column) -> Column:
    """The digest's cell in one third of a table."""
    return F.pmod(F.xxhash64(digest, third, F.lit(part)), third)


def _cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add up rows of (part, cell, n, x) by cell; empty cells vanish."""
    return rows.groupBy(*keys, "third", "part", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("x").alias("x")).where("n <> 0 or x <> 0")


def _tasks(rows: DataFrame, digests: Column) -> int:
    """How many tasks the rows' digests ask for."""
    return (rows.agg(F.sum(digests)).first()[0] or 0) // DIGESTS_PER_TASK + 1


def sketch(members: DataFrame, keys: list[str]) -> DataFrame:
    """Sketches of the digests under each key.

    ``members`` has the keys, ``third`` (cells in each third), ``digest`` and
    ``n``: 1, or -1 to subtract the digest. The result has a row per cell in
    use: part, cell, n (digests held) and x (their exclusive or).
    """
    at = F.explode(F.array(*[F.struct(
        F.lit(part).alias("part"), _cell(F.col("digest"), part, F.col("third")).alias("cell"))
        for part in range(3)]))
    return _cells(members.withColumn("at", at).select(
        *keys, "third", "at.part", "at.cell", F.col("n").cast("long").alias("n"), F.col("digest").alias("x")), keys)


def peel(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Recover digests from subtracted sketches.

    Recovered ones become rows of part 3 with the digest as cell and x, and n
    as 1 or -1 for the text that has it. Rows of parts 0 to 2 that are left
    show that their key's table was too small.
    """
    pure = (F.abs("n") == 1) & (F.col("x") == _checked(F.shiftrightunsigned("x", 16)))
    for part in [*range(3)] * ROUNDS:
        row = lambda p, cell, n: F.struct(
            F.lit(p).alias("part") if isinstance(p, int) else p.alias("part"), cell.alias("cell"), n.alias("n"))
        taken = F.array(row(3, F.col("x"), F.col("n")), *[
            row(p, _cell(F.col("x"), p, F.col("third")), -F.col("n")) for p in range(3) if p != part])
        stays = F.array(row(F.col("part"), F.col("cell"), F.col("n")))
        own = (F.col("part") == part) & pure & (_cell(F.col("x"), part, F.col("third")) == F.col("cell"))
        moved = cells.withColumn("to", F.explode(F.when(own, taken).otherwise(stays)))
        cells = _cells(moved.select(*keys, "third", "to.part", "to.cell", "to.n", "x"), keys)
    return cells


def differing(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The digests that only one text of a pair has: keys, digest, and n as 1 (first) or -1 (second).

    ``pairs`` has the keys, which name a pair, and the digests of its texts as
    ``one`` and ``other``. Rows with the same keys must not repeat. Pairs of
    equal texts have no rows in the result. The first tables are those of the
    texts' fingerprints, both in the larger one's size. Pairs whose tables fail
    go on to larger ones until none is left; each attempt is checkpointed.
    """
    tasks = _tasks(pairs, F.array_size("one") + F.array_size("other"))
    found, left, growth = None, pairs.repartition(tasks, keys[0]), 1
    while True:
        third = F.greatest(_third("one"), _third("other")) * growth
        side = lambda name, n: F.transform(name, lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))
        members = left.select(*keys, third.alias("third"), F.explode(
            F.concat(side("one", 1), side("other", -1))).alias("m")).select(*keys, "third", "m.digest", "m.n")
        state = peel(sketch(members, keys), keys).checkpoint()
        failed = state.where("part < 3").select(*keys).distinct()
        good = state.join(failed, keys, "left_anti").select(*keys, F.col("x").alias("digest"), "n")
        found = good if found is None else found.unionByName(good)
        if failed.isEmpty():
            return found
        left, growth = pairs.join(failed, keys, "left_semi").repartition(tasks, keys[0]), growth * 2


def _share(total: Column, apart: Column) -> Column:
    """The share of all passages that both texts have, from their numbers added up and those that differ."""
    apart = F.coalesce(apart, F.lit(0))
    return F.when(total == 0, F.lit(1.0)).otherwise((total - apart) / (total + apart))


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per pair: keys and ``likeness``, the share of all its passages that both texts have.

    It is 1 for equal texts and for two without passages.
    """
    apart = differing(pairs, keys).groupBy(*keys).agg(F.count("*").alias("apart"))
    sizes = pairs.select(*keys, (F.size("one") + F.size("other")).alias("total"))
    return sizes.join(apart, keys, "left").select(*keys, _share(F.col("total"), F.col("apart")).alias("likeness"))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``fingerprint``, the sketch of its ``digests``.

    It begins with the number of cells in each third and lists those in use as
    part, cell, n and x in hexadecimal, separated by spaces. Equal texts have
    equal fingerprints. Texts without passages have no row.
    """
    # With fewer tasks than a join has, the fingerprints would be shuffled again for it.
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = texts.repartition(max(least, _tasks(texts, F.array_size("digests"))), keys[0]).select(
        *keys, _third("digests").alias("third"), F.explode("digests").alias("digest"), F.lit(1).alias("n"))
    cell = F.concat_ws(".", F.col("part"), F.col("cell"), F.lower(F.hex("n")), F.lower(F.hex("x")))
    return sketch(members, keys).groupBy(*keys).agg(F.concat_ws(
        " ", F.max("third"), F.array_sort(F.collect_list(cell))).alias("fingerprint"))


def digests_of(prints: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``digests``, peeled from its ``fingerprint``.

    They are null for the very few fingerprints that can't be peeled, and
    empty for null and empty ones. Keys must not repeat.
    """
    words = prints.repartition(keys[0]).select(*keys, F.split("fingerprint", " ").alias("words"))
    cells = words.select(*keys, F.get("words", F.lit(0)).cast("int").alias("third"), F.explode(
        F.slice("words", F.lit(2), F.size("words"))).alias("cell")).withColumn("cell", F.split("cell", "[.]"))
    number = lambda at: F.conv(F.get("cell", F.lit(at)), 16, -10).cast("long")
    cells = cells.select(*keys, "third", F.get("cell", F.lit(0)).cast("int").alias("part"),
                         number(2).alias("n"), number(3).alias("x"), F.get("cell", F.lit(1)).cast("long").alias("cell"))
    peeled = peel(cells, keys).groupBy(*keys).agg(
        F.min("part").alias("least"), F.array_sort(F.collect_list("x")).alias("found"))
    return prints.select(*keys).join(peeled, keys, "left").select(*keys, F.when(
        F.col("least").isNull(), F.array().cast("array<long>")).when(F.col("least") == 3, F.col("found")).alias("digests"))
