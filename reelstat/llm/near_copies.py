"""Groups of near copies: tensored MinHash tables propose, whole shingle sets decide.

A text is the set of its word shingles. Two collections of short MinHash keys
are computed per set, and every pair of one key from each collection names a
table, so that ``n`` tables need about ``2 * sqrt(n)`` keys. Texts that meet
in a table are compared on their whole sets before they are linked.

Equal sets are reduced to one representative first. Texts that meet are
gathered under the smallest id of their table; a gathering is compared
completely, in blocks of bounded size if it is large.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.llm.words import mix, shingle_sets

#: MinHashes in one key of a collection.
KEY_HASHES = 3
#: Largest chance that two texts at the threshold share no table.
MISS = 1e-4
#: Shingles of a gathering that one task compares.
BLOCK_SHINGLES = 1_500_000

_SKETCH = "id long, n_shingles long, high long, low long, left array<long>, right array<long>"
_LINKS = "hub long, block int, id long, root long, size long"


def _keys_per_side(percent: int) -> int:
    missed = 1 - (percent / 100) ** KEY_HASHES
    return max(1, math.ceil(math.log(MISS / 2) / math.log(missed))) if missed else 1


def _sketch(words: int, side: int):
    factors = np.random.default_rng(4).integers(
        0, 2**63, 2 * side * KEY_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), 2**64 - 1, np.uint64)
        for i in range(0, len(shingles), 4096):
            least = np.minimum(least, (shingles[i:i + 4096] * factors[:, None]).min(axis=1))
        key = np.zeros(2 * side, np.uint64)
        for part in least.reshape(2 * side, KEY_HASHES).T:
            key = mix(key * np.uint64(31) + part)
        return key.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, left, right = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                counts.append(len(shingles))
                digests.append(np.frombuffer(
                    hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64))
                key = keys(shingles) if len(shingles) else np.zeros(0, np.int64)
                left.append(key[:side])
                right.append(key[side:])
            if counts:
                high, low = np.array(digests).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(counts, pa.int64()), pa.array(high),
                     pa.array(low), pa.array(left, pa.list_(pa.int64())),
                     pa.array(right, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "high", "low", "left", "right"])

    return run


def _meetings(sketches: DataFrame) -> DataFrame:
    """Distinct (hub, id): ids that share a table, under the smallest id of that table.

    A template's texts share their keys. Keys are therefore counted with
    partial sums, and each result is a checkpointed table of its own, which
    lets Spark split the joins at frequent keys.
    """
    one = sketches.select("id", F.explode(F.concat(
        F.transform("left", lambda key, i: F.struct(i.alias("slot"), key.alias("key"))),
        F.transform("right", lambda key, i: F.struct((-1 - i).alias("slot"), key.alias("key"))),
    )).alias("side")).select("id", "side.slot", "side.key")
    # Tables are formed only for texts that meet another one on both sides.
    met = one.groupBy("slot", "key").count().where("count > 1").drop("count").checkpoint()
    sides = one.join(met, ["slot", "key"], "left_semi").groupBy("id").agg(
        F.collect_list(F.when(F.col("slot") >= 0, F.struct("slot", "key"))).alias("left"),
        F.collect_list(F.when(F.col("slot") < 0, F.struct("slot", "key"))).alias("right")).checkpoint()
    tables = sides.select("id", "right", F.explode("left").alias("l")).select(
        "id", "l", F.explode("right").alias("r")).select("id", F.xxhash64("l", "r").alias("key"))
    hubs = tables.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where(
        "n > 1").drop("n").checkpoint()
    return tables.join(hubs, "key").where("hub < id").select("hub", "id").distinct()


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and sizes of a column of lists."""
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


class _Sets:
    """Sets as runs of dense codes, to be compared with one set at a time."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        distinct, self.codes = np.unique(values, return_inverse=True)
        self.flags = np.zeros(len(distinct), bool)
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    def members(self, at: np.ndarray) -> np.ndarray:
        """The codes of several sets, one after another."""
        sizes = self.sizes[at]
        shift = np.repeat(self.starts[at] - (np.cumsum(sizes) - sizes), sizes)
        return self.codes[np.arange(sizes.sum()) + shift]

    def near(self, one: int, at: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets ``at``, whose codes are given, are near the set ``one``."""
        own = self.codes[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.flags[own] = True
        sizes = self.sizes[at]
        both = np.add.reduceat(self.flags[codes], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.flags[own] = False
        return 100 * both >= percent * (sizes + self.sizes[one] - both)


def _link_block(percent: int):
    """Label each set of a block with the first set found in its component."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        sets = _Sets(*_flat(table.column("shingles")))
        root, rest = np.arange(len(ids)), np.arange(len(ids))
        rest_codes, queue = sets.members(rest), []
        gone = np.zeros(len(ids), bool)
        while True:
            if not queue:
                left = rest[~gone[rest]]
                if len(left) < 2:
                    break
                queue.append(left[0])
                gone[left[0]] = True
            one = queue.pop()
            if gone[rest].sum() * 4 > len(rest):
                rest = rest[~gone[rest]]
                if not len(rest):
                    break
                rest_codes = sets.members(rest)
            found = rest[sets.near(one, rest, rest_codes, percent) & ~gone[rest]]
            gone[found] = True
            root[found] = root[one]
            queue.extend(found)
        return pa.table({"hub": pa.array(np.full(len(ids), key[0].as_py())),
                         "block": pa.array(np.full(len(ids), key[1].as_py(), np.int32)),
                         "id": ids, "root": ids[root], "size": sets.sizes.astype(np.int64)})

    return run


def _link_visitors(percent: int):
    """Link a group of sets of other blocks to each component of this block that holds a near one."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, roots = table.column("id").to_numpy(), table.column("root").to_numpy()
        visitor = table.column("visitor").to_numpy()
        home = np.flatnonzero(~visitor)
        found_a, found_b = [ids[:0]], [ids[:0]]
        if len(home) and visitor.any():
            sets = _Sets(*_flat(table.column("shingles")))
            codes = sets.members(home)
            for one in np.flatnonzero(visitor):
                near = np.unique(roots[home[sets.near(one, home, codes, percent)]])
                found_a.append(np.full(len(near), ids[one]))
                found_b.append(near)
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return run


def _links(texts: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all representatives whose sets are near, as columns a and b."""
    meetings = _meetings(sketches).checkpoint()
    met = meetings.select("id").union(meetings.select(F.col("hub").alias("id"))).distinct()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    sets = texts.join(met, "id", "left_semi").mapInArrow(
        sets_of, "id long, shingles array<long>").checkpoint()

    sized = meetings.join(sketches.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).checkpoint()
    members = meetings.join(blocks, "hub").select(
        "hub", "blocks", "id", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    hubs = blocks.select("hub", "blocks", F.col("hub").alias("id"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    placed = members.unionByName(hubs)
    labelled = placed.join(sets, "id").groupBy("hub", "block").applyInArrow(
        _link_block(percent), _LINKS).checkpoint()
    within = labelled.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))

    # Of a gathering in several blocks, what its hub doesn't reach visits the other blocks,
    # in groups of bounded size, too: a comparison holds one block and one group.
    several = labelled.join(blocks.where("blocks > 1"), "hub").where("id <> hub")
    apart = several.where("root <> hub")
    groups = apart.groupBy("hub").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("groups")).checkpoint()
    visitors = apart.join(groups, "hub").select(
        "hub", "id", "root", F.lit(True).alias("visitor"),
        F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda b: b != F.col("block"))).alias("block"),
        F.pmod(F.xxhash64("id"), "groups").cast("int").alias("group"))
    homes = several.join(groups, "hub").select(
        "hub", "id", "root", F.lit(False).alias("visitor"), "block",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    across = visitors.unionByName(homes).join(sets, "id").groupBy("hub", "block", "group").applyInArrow(
        _link_visitors(percent), "a long, b long")
    return within.unionByName(across)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, component_id and kept.

    Two texts are linked if they share at least ``percent`` in a hundred of
    the ``words``-word shingles that either has. ``component_id`` is the
    smallest id reachable over links, the row's own included; ``kept`` marks
    the row that has it. Texts that are null, empty or without words are
    linked with nothing. Rows with a null id belong to no group and are kept.
    Rows that repeat an id share its group and its ``kept``. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketch(words, _keys_per_side(percent)), _SKETCH).checkpoint()
    equal = sketches.where("n_shingles > 0 and id is not null").groupBy("high", "low").agg(
        F.min("id").alias("first"))
    chosen = sketches.join(equal, ["high", "low"]).where("id = first").drop("first").dropDuplicates(["id"])
    edges = _links(texts, chosen, words, percent)
    found = components(edges)
    groups = equal.join(found, equal["first"] == found["a"], "left").select(
        "high", "low", F.coalesce("b", "first").alias("component"))
    rows = sketches.select("id", "n_shingles", "high", "low").join(groups, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                       F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
