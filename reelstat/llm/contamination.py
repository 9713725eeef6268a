"""Passages of benchmark items in documents, found by an Aho-Corasick automaton.

A passage is a window of so many consecutive words of an item; an item with
fewer words is a single window. Case (A-Z) and all that separates words are
ignored. The automaton reads words, not characters: each word of the items is a
symbol, and all other words share one that no window holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import plain_words

#: Item words that one automaton takes; a larger benchmark is searched for in several scans.
BLOCK_WORDS = 100_000
#: Longer items are cut into parts of so many words, which share all windows between them.
PART_WORDS = 5_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_FIRST_SYMBOL, _OTHER = 0x10000, " "
Spans = list[tuple[int, int]]


def merge_spans(spans: Spans) -> Spans:
    """The spans in order, overlapping ones as one."""
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


class PassageFinder:
    """Finds the windows of items, given as (id, words joined by spaces)."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], words: int):
        self._symbols: dict[bytes, str] = {}
        self._automaton = ahocorasick.Automaton()
        for item, text in items:
            symbols = "".join([self._symbols.setdefault(word, chr(_FIRST_SYMBOL + len(self._symbols)))
                               for word in text.encode().split()])
            for first in range(max(1, len(symbols) - words + 1)):
                window = symbols[first:first + words]
                if window not in self._automaton:
                    self._automaton.add_word(window, (len(window), set()))
                self._automaton.get(window)[1].add(item)
        self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[Spans, set[str]]:
        """Word positions inside any window, as spans, and the ids of the windows' items."""
        if not self._symbols:
            return [], set()
        spans, items = [], {}
        for last, (length, ids) in self._automaton.iter("".join(map(self._symbols.get, words, repeat(_OTHER)))):
            spans.append((last + 1 - length, last + 1))
            items[id(ids)] = ids
        return merge_spans(spans), set().union(*items.values()) - {None}


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[str | None, str], ...], words: int) -> PassageFinder:
    """A worker keeps its automaton between tasks."""
    return PassageFinder(items, words)


def _scan(items: tuple[tuple[str | None, str], ...], words: int):
    """Adds the passages of these items to those that each row already has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items, words)
        for batch in batches:
            found = []
            for text, n_hit, before, ids in zip(*[batch.column(c) for c in ("text", "n_hit", "passages", "items")],
                                                strict=True):
                text = text.as_py()
                tokens = plain_words(text)
                spans, new = finder.find(tokens)
                passages, ids = before.as_py(), ids.as_py()
                n_hit = n_hit.as_py()
                if spans:
                    # Positions of words become offsets in the original text.
                    bounds = [m.span() for m in _WORD.finditer(text)]
                    merged = merge_spans([(p["start"], p["end"]) for p in passages]
                                         + [(bounds[a][0], bounds[b - 1][1]) for a, b in spans])
                    n_hit = sum(len(_WORD.findall(text, a, b)) for a, b in merged)
                    passages = [{"start": a, "end": b} for a, b in merged]
                    ids = sorted({*ids, *new})
                found.append((len(tokens), n_hit, passages, ids))
            columns = [pa.array(c, batch.schema.field(name).type) for name, c in zip(
                ("n_words", "n_hit", "passages", "items"), zip(*found, strict=True), strict=True)] if found else [
                batch.column(c) for c in ("n_words", "n_hit", "passages", "items")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), *columns], batch.schema.names)
    return run


def item_parts(items: DataFrame, words: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The items' normalised words as (item, words, n), long items in parts; items without words have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.trim(F.regexp_replace(F.translate(text_col, upper, upper.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    split = items.select(F.col(id_col).cast("string").alias("item"), plain.alias("plain")).where("plain <> ''").select(
        "item", F.split("plain", " ").alias("all"))
    step = max(PART_WORDS - words + 1, 1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - words + 1, F.lit(1)), F.lit(step))
    return split.select("item", F.explode(F.transform(starts, lambda at: F.slice("all", at, step + words - 1))).alias(
        "part")).select("item", F.array_join("part", " ").alias("words"), F.size("part").alias("n")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Where documents repeat ``words`` consecutive words of an item.

    Returns one row per document: its id, n_words, n_hit (words inside any
    passage), passages (start and end offsets in the text, in characters,
    overlapping ones merged) and items (ids of the items found, as text,
    sorted). Null and empty texts have no words. Items that share an id count
    as one; items without id mark words but aren't listed. Repeated rows and
    null ids of documents are kept as they come, other columns are left out.

    The items are dealt to automata of bounded size, one in most cases, and
    each scans the documents once.
    """
    parts = item_parts(items, words, item_col)
    blocks = max(1, -(-(parts.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS))
    none = "array<struct<start: bigint, end: bigint>>"
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.array().cast(none).alias("passages"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        own = parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).select("item", "words").collect()
        if block:  # a scan starts from what those before it found
            rows = rows.checkpoint()
        rows = rows.mapInArrow(_scan(tuple(sorted(map(tuple, own), key=repr)), words), rows.schema)
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", "passages", "items")
