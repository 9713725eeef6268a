"""Pack token sequences by the sum-of-squares rule.

Each document goes where the squared numbers of open sequences per free space
add up to the least afterwards. That keeps sequences of all free spaces in
stock, so that later documents find one that they fill.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import free_name

#: Pieces that one task packs; each task leaves a few sequences unfilled.
GROUP_PIECES = 25_000
#: Words whose token ids a worker keeps.
_KEPT_WORDS = 400_000
#: Byte-level vocabularies write the bytes that can't be printed as the characters from 256 on.
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_worker: dict[str, "WordTokens"] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit integers, made when first asked for.

    Fits byte-level tokenizers that lower-case, drop white space and keep runs
    of letters apart from punctuation, so that a text's ids are those of its
    words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > _KEPT_WORDS:
            self.clear()
        # Most new words are plain letters, which the model takes without further preparation.
        if word.isalpha() and word.islower():
            ids = _packed([t.id for t in self._model.tokenize(word.decode())])
        else:
            text = word.decode()
            letters = text.rstrip(".,;:!?|")
            if letters.isalpha() and letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
                plain = letters.encode()
                end = word[len(plain):]
                ids = _packed([t.id for t in self._model.tokenize(plain.decode("latin-1").translate(
                    _BYTE_SIGNS))]) + (self[end] if end else b"")
            else:
                ids = _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @classmethod
    def of(cls, path: str) -> "WordTokens":
        """The worker's own copy, kept between tasks."""
        if path not in _worker:
            _worker[path] = cls(path)
        return _worker[path]

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        data = text.encode()
        # Special tokens are told by their case; all else is lower-cased by the tokenizer.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut each text's token ids, ended by ``end_id``, into pieces of at most ``length``.

    Returns id, piece (from 0), start, length, ids_crc32 and, if asked for,
    the ids as little-endian 32-bit integers. A text that fits stays whole.
    Null and empty texts consist of the end alone. ``tokenizer`` is a file
    that every executor has. Repeated rows and null ids are kept as they come.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(texts), 500):
                at, found = [], []
                for i, text in enumerate(texts.slice(first, 500), first):
                    ids = tokens.ids(text.as_py()) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start:start + 4 * length]
                        at.append(i)
                        found.append((piece, start // 4, len(part) // 4, zlib.crc32(part), part)[:4 + with_ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at, pa.int64())),
                     *[pa.array(c, pa.binary() if i == 4 else pa.int32() if i == 0 else pa.int64())
                       for i, c in enumerate(zip(*found, strict=True))]], names)

    return rows.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", ids binary" * with_ids)


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, all from 1 to ``capacity``; larger ones are placed first."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    stock = np.zeros(capacity + 1, np.int64)  # open bins by free space
    open_bins: dict[int, list[int]] = defaultdict(list)
    n = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        # What the sum of squares gains by moving a bin from one free space to another.
        after = 2 * stock[:capacity + 1 - size] + 1
        after[0] = 0
        gain = after.copy()
        gain[:-1] -= 2 * stock[size:capacity] - 1
        gain[:-1][stock[size:capacity] == 0] = np.iinfo(np.int64).max
        space = int(np.argmin(gain)) + size
        if space == capacity:
            bins[i], n = n, n + 1
        else:
            stock[space] -= 1
            bins[i] = open_bins[space].pop()
        offsets[i] = capacity - space
        if space > size:
            stock[space - size] += 1
            open_bins[space - size].append(bins[i])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    Pieces are dealt to groups at random, by all their columns and their place
    in the input, and each group is packed by itself; sequence ids are unique
    but not consecutive. Pieces in a sequence leave no gap. Repeated rows are
    packed as often as they come. An empty table stays empty. All columns
    travel with their piece, so leave out what isn't needed; columns named
    sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    deal, group = free_name("_deal", pieces), free_name("_group", pieces)
    # The deal must not change if a task runs again, so it is fixed on disk.
    dealt = pieces.withColumn(deal, F.xxhash64(F.monotonically_increasing_id(), length_col)).checkpoint()
    groups = max(1, -(-dealt.count() // GROUP_PIECES))
    dealt = dealt.withColumn(group, F.pmod(deal, F.lit(groups)))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(length_col, "descending"), (deal, "ascending")])
        bins, offsets = pack_sizes(table.column(length_col).to_numpy(), capacity)
        return table.drop_columns([deal, group]).append_column(
            "sequence_id", pa.array(bins + (key[0].as_py() << 32))).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy(group).applyInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_with_ids(docs: DataFrame, tokenizer: str, path: str, length: int = 2048) -> DataFrame:
    """The documents' pieces with their token ids, packed into sequences of ``length`` tokens.

    The pieces are written to the new folder ``path``. Only their keys and
    lengths are packed, so that no task holds the ids of a whole group; the
    ids are joined to the places afterwards.
    """
    token_pieces(docs, tokenizer, length, with_ids=True).withColumn(
        "_piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    places = pack(pieces.select("_piece", "length"), length).drop("length")
    return pieces.join(places, "_piece").drop("_piece")
