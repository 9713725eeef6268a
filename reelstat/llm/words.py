"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a longest run of bytes other than space and the ASCII controls 9 to
13; A-Z are lower-cased. Words are identified by a 64-bit hash, so that whole
batches of text are handled by a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is worked on in slices of about this many bytes.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5
_PLACES = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}
#: Makes a-z of A-Z, and spaces of all ASCII but letters and digits.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(_PLAIN).split()


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; the table grows by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(n, SLICE_BYTES).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive texts: (first text, bytes, offsets of its texts and the end).

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a slice starts and ends; no word crosses two texts."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = _SPACE[data]
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word, case ignored for A-Z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts: (first text, hashes, offsets of its texts and the end)."""
    for first, data, offsets in slices(texts):
        starts, ends = word_bounds(data, offsets)
        yield first, hash_words(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of so many words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    for _, hashes, offsets in words_of(texts):
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            runs += hashes[i:i + len(runs)] * _PLACES[i]
        runs = mix(runs)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:
                short = hashes[a:b] * _PLACES[:b - a]
                yield mix(short.sum(keepdims=True) + np.uint64(b - a)) if b > a else short
