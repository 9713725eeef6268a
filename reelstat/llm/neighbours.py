"""Nearest vectors by inner product, through learned partitions.

The neighbour graph of a sample is cut into parts of equal size that keep
neighbours together, and a small classifier learns to tell from a vector in
which parts its neighbours lie. Every vector is stored in its likeliest part;
a query is compared exactly with all vectors of its several likeliest parts.
How many those are is settled on the sample, for a wanted recall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Neighbours of each vector in the graph.
GRAPH_NEIGHBOURS = 12
#: Vectors and queries that meet in one task, at most about.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000


@dataclass(frozen=True)
class Router:
    """Tells in which parts a vector's neighbours are likely; ``probes`` of them are searched."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n likeliest parts of each vector, likeliest first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :n].astype(np.int32)


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Places of the k nearest vectors of each query, but for its own place."""
    found = []
    for i in range(0, len(queries), 256):
        scores = queries[i:i + 256] @ vectors.T
        scores[np.arange(len(scores)), own[i:i + 256]] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size, 5 % more at most; ``parts`` is a power of two.

    Halving along main directions gives the first cut. Then vectors move to
    the part that holds most of their neighbours, those that gain most first,
    as long as there is room.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        halves = []
        for group in groups:
            centred = vectors[group] - vectors[group].mean(0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = group[np.argsort(centred @ main, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    part = np.empty(len(vectors), np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    room = int(np.ceil(1.05 * len(vectors) / parts)) - np.bincount(part, minlength=parts)
    rows = np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (rows[:, None], part[neighbours]), 1)
        best = votes.argmax(1)
        gain = votes[rows, best] - votes[rows, part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if room[best[i]] > 0:
                room[best[i]] -= 1
                room[part[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(sample: np.ndarray, parts: int, recall: float, k: int = 20, seed: int = 3) -> Router:
    """Learn parts from a sample; one vector in eight is kept back to settle the number of probes."""
    held = np.arange(len(sample)) % 8 == 7
    learnt, queries = sample[~held], sample[held]
    if parts < 2 or len(learnt) <= max(k, GRAPH_NEIGHBOURS) or not len(queries):
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    neighbours = _nearest(learnt, learnt, GRAPH_NEIGHBOURS, np.arange(len(learnt)))
    part = cut_graph(learnt, neighbours, parts)
    wanted = np.zeros((len(learnt), parts))
    np.add.at(wanted, (np.arange(len(learnt))[:, None], part[neighbours]), 1 / GRAPH_NEIGHBOURS)
    weights = np.random.default_rng(seed).normal(0, 0.01, (sample.shape[1] + 1, parts))
    x = np.column_stack([learnt, np.ones(len(learnt))])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 201):
        z = x @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        grad = x.T @ (p / p.sum(1, keepdims=True) - wanted) / len(x)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        weights -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    router = Router(weights[:-1], weights[-1], parts)
    homes = router.parts(learnt, 1)[:, 0]
    near = homes[_nearest(queries, np.vstack([learnt, np.full((1, learnt.shape[1]), 0.0)]), k,
                          np.full(len(queries), len(learnt)))]
    ranks = np.argsort(router.parts(queries, parts), axis=1)
    needed = np.sort(np.take_along_axis(ranks, near, axis=1).ravel())
    return Router(router.weights, router.bias, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks])
    return values.astype(np.float64).reshape(len(column), -1)


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k nearest of the vectors for each query that score its ``least`` or more, ties to smaller ids."""
    query_ids, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
    found = [(query_ids[:0], ids[:0], np.zeros(0))]
    if len(query_ids) and len(ids):
        q, x = _vectors(queries.column("vector")), _vectors(vectors.column("vector"))
        wanted = queries.column("least").to_numpy()
        for i in range(0, len(q), 256):
            scores = q[i:i + 256] @ x.T
            scores[query_ids[i:i + 256, None] == ids] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -1e300)
            least = np.maximum(least, wanted[i:i + 256])
            # Scores from matrix products may differ in their last bits; near the limit all are kept.
            a, b = np.nonzero(scores >= np.maximum(least - 1e-9 * np.abs(least), -1e300)[:, None])
            exact = (q[i + a] * x[b]).sum(axis=1)
            enough = exact >= wanted[i + a]
            a, b, exact = a[enough], b[enough], exact[enough]
            order = np.lexsort((ids[b], -exact, a))
            a, b, exact = a[order], b[order], exact[order]
            first = np.arange(len(a)) - np.searchsorted(a, a) < k
            found.append((query_ids[i + a[first]], ids[b[first]], exact[first]))
    query, near, score = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"query": query, "near": near, "score": score})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = 0.95, sample: int = 8192,
                    part_vectors: int = 2000) -> DataFrame:
    """Per query its k nearest vectors: query_id, rank from 1, the vector's id, and score.

    ``queries`` has the same columns as ``vectors``. The score is the inner
    product in double precision; ties go to smaller ids. A query never finds
    its own id. Repeated rows count once. Vectors take no part if they are null, zero, hold a null or
    non-finite number, have a null id, or another length than most. The parts
    are fitted to ``sample`` vectors at most, all vectors are searched.
    ``recall`` is the share of true neighbours to find. Empty tables give no rows.
    """
    def usable(frame: DataFrame) -> DataFrame:
        fine = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return frame.where(F.col(id_col).isNotNull() & fine & F.exists(vector_col, lambda v: v != 0)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    sizes = usable(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    fitting = usable(vectors).where(F.size("vector") == size)
    # Repeated rows would take the places of other neighbours. Few tables have any, so they are looked for by hash first.
    if not fitting.groupBy("id", F.xxhash64("vector")).count().where("count > 1").isEmpty():
        fitting = fitting.dropDuplicates(["id", "vector"])
    # More than k + 1 copies of a vector can't all be among the nearest k: those with the smallest ids are.
    copies = Window.partitionBy(F.xxhash64("vector")).orderBy("id")
    rows = fitting.withColumn(
        "copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable(queries).where(F.size("vector") == size)

    chosen = rows.orderBy(F.xxhash64(F.lit(9), "id"), "id").limit(sample).toPandas()["vector"].tolist()
    parts = 1 << max(0, min(total // part_vectors, sample // 64)).bit_length()
    router = fit_router(np.array(chosen, float).reshape(len(chosen), size), parts, recall, k)

    def routed(n: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    likely = router.parts(_vectors(batch.column("vector")), n)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(likely), pa.list_(pa.int32()))], ["id", "vector", "parts"])
        return run

    def dealt(frame: DataFrame, n: int) -> DataFrame:
        schema = f"id long, vector {dict(frame.dtypes)['vector']}, parts array<int>"
        return frame.mapInArrow(routed(n), schema).select(
            "id", "vector", F.posexplode("parts").alias("place", "part")).checkpoint()

    stored, asking = dealt(rows, 1), dealt(asked, router.probes)
    blocks = lambda frame, most, name: frame.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    key = ["part", "row", "column"]

    def search(asking: DataFrame) -> DataFrame:
        grid = blocks(stored, BLOCK_VECTORS, "rows").join(blocks(asking, BLOCK_QUERIES, "columns"), "part")
        left = asking.join(grid, "part").withColumn("column", own("columns")).withColumn("row", every("rows"))
        right = stored.join(grid, "part").withColumn("row", own("rows")).withColumn("column", every("columns"))
        return left.select(*key, "id", "vector", "least").groupBy(*key).cogroup(
            right.select(*key, "id", "vector").groupBy(*key)).applyInArrow(
            lambda q, v: _best(q, v, k), "query long, near long, score double")

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "near"))
    found, first = None, 0
    while first < router.probes:
        after = max(1, 4 * first)
        now = asking.where(F.col("place").between(first, after - 1))
        if found is None:
            new = search(now.withColumn("least", F.lit(-1e300)))
        else:
            last = found.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("least"))
            now = now.join(last, "id", "left").withColumn("least", F.coalesce("least", F.lit(-1e300)))
            new = found.drop("rank").unionByName(search(now))
        found, first = new.distinct().withColumn("rank", rank).where(F.col("rank") <= k).checkpoint(), after
    return found.select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("near").alias(id_col), "score")
