"""Draw the documents that look most like a target corpus, by hashed n-gram importance weights.

An n-gram's bucket weighs as much as the logarithm of how much more frequent it
is in the target than in the documents. A document's weight is the sum over its
n-grams; Gumbel noise on top makes the highest scores a sample without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelstat.llm.words import plain_words
from reelstat.operators.ranking import number_all_rows

#: N-grams that one table takes at a time; a longer text has a table of its own.
TABLE_GRAMS = 100_000


class GramTable:
    """The distinct n-grams of a batch in an open-addressed table.

    Each n-gram goes to the first free slot from its 64-bit hash on. ``slots``
    has the slot of each occurrence; ``buckets`` and ``counts`` are by slot.
    Equal hashes are told apart by their bytes.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        texts = np.empty(len(grams), object)
        texts[:] = grams
        size = 1 << (2 * len(grams)).bit_length()
        owner = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]  # of several takers the last one stays
            other = owner[at]
            same = keys[other] == keys[waiting]
            same[same] = texts[other[same]] == texts[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        taken = np.flatnonzero(owner >= 0)
        self.buckets[taken] = np.fromiter(map(crc32, texts[owner[taken]]), np.int64, len(taken)) % buckets


def grams_of(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by single spaces."""
    grams = list(words)
    for n in range(2, longest + 1):
        grams += [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
    return grams


def _tables(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[GramTable, list[int], list[int]]]:
    """Tables of consecutive texts, with each text's number of n-grams and of words."""
    grams, sizes, words = [], [], []
    for text in texts:
        plain = plain_words(text.as_py() or "")
        own = grams_of(plain, longest)
        if grams and len(grams) + len(own) > TABLE_GRAMS:
            yield GramTable(grams, buckets), sizes, words
            grams, sizes, words = [], [], []
        grams += own
        sizes.append(len(own))
        words.append(len(plain))
    if sizes:
        yield GramTable(grams, buckets), sizes, words


def bucket_counts(texts: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; at most ``buckets`` rows reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _, _ in _tables(batch.column(0), longest, buckets):
                total += np.bincount(table.buckets, table.counts, buckets).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    source, target = source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's id, n_words, n_features (its n-grams) and weight, the sum of their buckets' gains."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for table, sizes, words in _tables(batch.column("text"), longest, len(gains)):
                sums = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(sizes)), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(sums[ends] - sums[ends - sizes])], ["id", "n_words", "n_features", "weight"])
                first += len(sizes)

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def gumbel_noise(id_col: str, seed: str) -> Column:
    """Repeatable Gumbel noise in thousandths, rounded down, from a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: str = "2024", id_col: str = "doc_id") -> DataFrame:
    """Score all documents by their likeness to the target texts and draw the best ``percent`` of them.

    Returns one row per document: its id, n_features, weight, score and rank,
    from 1 for the highest score, ties to the smaller id; documents that aren't
    drawn have no rank. Only documents of ``least_words`` or more are drawn and
    counted in the percentage. Null and empty texts have no n-grams and weight
    0. Without target texts all buckets are smoothed alike. Repeated rows are
    scored and drawn one by one, null ids come last among equals; columns other
    than id and text are left out.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    # Sorting reads its input twice, so the texts are read before.
    scored = with_weights(docs, gains, longest, id_col).withColumn(
        "score", F.col("weight") + gumbel_noise(id_col, seed)).checkpoint()
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    placed = number_all_rows(scored, [(F.col("n_words") < least_words), F.desc("score"), F.asc_nulls_last(id_col)], "_place")
    return placed.select(id_col, "n_features", "weight", "score",
                         F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))
