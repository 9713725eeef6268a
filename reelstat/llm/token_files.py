"""Document lengths in flat token files without an index.

The files of a folder, in order of their names, are one stream of token ids in
which a reserved id ends each document; a document may begin in one file and
end in another. Blocks of the stream are searched for that id by vector
operations, each by itself. A prefix scan over one short row per block then
tells where the document that reaches into a block began.

Spark's text reader cuts files of any size, in any store that Spark reads, into
splits that end with a separator. The separator is a byte that the reserved id
doesn't contain, so no such id lies across two splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of a block; a block also takes in the rest of the last batch of rows.
BLOCK_BYTES = 1 << 23
#: Spark's text reader leaves these bytes out where a file begins with them.
MARK = b"\xef\xbb\xbf"

_BLOCKS = "path string, split long, block long, bytes long, file_bytes long, ends array<long>, n array<long>, last array<long>"


def _places(data: bytes, wanted: bytes) -> np.ndarray:
    """Every place where the wanted bytes stand, whether or not a token begins there."""
    data = np.frombuffer(data, np.uint8)
    several = max(0, len(data) - len(wanted) + 1)
    found = np.ones(several, bool)
    for i, byte in enumerate(wanted):
        found &= data[i:i + several] == byte
    return np.flatnonzero(found)


def _ends(end: bytes, separator: bytes, most: int):
    """Per block: its bytes, the places of the end id, and their number and last one by remainder.

    Which of the places are tokens depends on the bytes before the block. The
    remainders, of the division by the size of a token, tell them apart later.
    """
    width = len(end)

    def block(at: tuple, number: int, lines: list[bytes]) -> pa.RecordBatch:
        path, split, size = at
        if size % width:
            raise ValueError(f"{path} ends within a token")
        data = separator.join([*lines, b""])
        ends = _places(data, end)
        own = [ends[ends % width == rest] for rest in range(width)]
        values = [path, split, number, len(data), size, ends, [len(e) for e in own], [int(e[-1]) if len(e) else None for e in own]]
        kinds = [pa.string(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                          [field.split()[0] for field in _BLOCKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, number, lines, held = None, 0, [], 0
        for batch in batches:
            path, split = batch.column("path").dictionary_encode().indices.to_numpy(), batch.column("split").to_numpy()
            bounds = [0, *np.flatnonzero((np.diff(path) != 0) | (np.diff(split) != 0)) + 1, len(batch)]
            for first, after in zip(bounds, bounds[1:]):
                if first == after:
                    continue
                here = tuple(batch.column(name)[first].as_py() for name in ("path", "split", "file_bytes"))
                if lines and (here != at or held >= most):
                    yield block(at, number, lines)
                    number, lines, held = number + 1, [], 0
                at = here
                part = batch.column("value").slice(first, after - first)
                lines += part.to_pylist()
                held += part.nbytes
        if lines:
            yield block(at, number, lines)

    return run


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 4,
                     block: int = BLOCK_BYTES) -> DataFrame:
    """Per document: number (from 0), start, n_tokens without its end, and closed.

    ``width`` is the bytes of an id: 1, 2, 4 or 8, little-endian. Tokens
    after the last end are a document that isn't closed. Two ends in a row
    enclose a document of 0 tokens. Empty files and folders without files have
    none. Files may have any size: their splits are read by separate tasks,
    which hold ``block`` bytes at a time. A file that ends within a token
    raises an error.
    """
    end = end_id.to_bytes(width, "little")
    separator = next(bytes([b]) for b in range(10, 127) if b not in end)
    lines = spark.read.option("lineSep", separator.decode()).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_bytes"), F.col("value").cast("binary").alias("value"))
    blocks = lines.mapInArrow(_ends(end, separator, block), _BLOCKS).checkpoint()
    keys = ["path", "split", "block"]
    before = lambda window: window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    # One row per block is scanned; the places stay where they are. The last line of a file may lack its separator.
    of_file = Window.partitionBy("path")
    in_file = F.sum("bytes").over(before(of_file))
    cut = F.when(in_file.isNull() & (F.sum("bytes").over(of_file) < F.col("file_bytes")), F.lit(len(MARK)) if not set(end) & set(MARK)
                 else F.raise_error(F.concat(F.col("path"), F.lit(" begins with a byte order mark, which may hold an end"))).cast("int"))
    sized = blocks.select(*keys, "n", "last", "bytes", "file_bytes", F.coalesce(cut, F.lit(0)).alias("cut"))
    sized = sized.withColumn("bytes", F.col("bytes") + F.col("cut"))
    sized = sized.withColumn("bytes", F.least("bytes", F.col("file_bytes") - F.coalesce(F.sum("bytes").over(before(of_file)), none)))
    everything = before(Window.partitionBy())
    of_tokens = lambda name: F.get(name, F.col("rest"))
    scanned = sized.withColumn("at", F.coalesce(F.sum("bytes").over(everything), none) + F.col("cut")).withColumn(
        "rest", F.pmod(-F.col("at"), F.lit(width)).cast("int")).select(
        *keys, "at", "rest", "bytes", of_tokens("n").alias("n"),
        ((F.col("at") + of_tokens("last")) / width + 1).cast("bigint").alias("next")).withColumn(
        "number", F.coalesce(F.sum("n").over(everything), none)).withColumn(
        "from", F.coalesce(F.max("next").over(everything), none))
    placed = blocks.select(*keys, "ends").join(scanned, keys).select("number", "from", F.transform(
        F.filter("ends", lambda e: e % width == F.col("rest")),
        lambda e: ((F.col("at") + e) / width).cast("bigint")).alias("ends"))
    closed = placed.select("number", "from", "ends", F.posexplode("ends").alias("i", "end")).select(
        (F.col("number") + F.col("i")).alias("number"),
        F.when(F.col("i") == 0, F.col("from")).otherwise(F.get("ends", F.col("i") - 1) + 1).alias("start"),
        "end", F.lit(True).alias("closed"))
    rest = scanned.agg(F.sum("n").alias("number"), F.coalesce(F.max("next"), none).alias("start"),
                       (F.sum("bytes") / width).cast("bigint").alias("end"), F.lit(False).alias("closed")).where("end > start")
    return closed.unionByName(rest).select(
        "number", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
