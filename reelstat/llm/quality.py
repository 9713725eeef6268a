"""A text quality classifier learned from trusted positives and unlabelled text.

No negatives are needed: the risk on them is that on unlabelled text less the
positives' part in it, given the share of positives (the class prior), and it
is kept from falling below zero (the non-negative unbiased risk). The prior is
estimated from the same two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import hash_words, slices, word_bounds

#: Bytes whose share in the text is a feature each.
_MARKS = b"!|*$%&#.,;:?\"'()<>{}[]=_/\\@+-\n"
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ")
_N_FEATURES = len(_MARKS) + len(_KINDS) + 6


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Features of consecutive texts, a row each: shares of characters, word lengths and repetition."""
    for _, data, offsets in slices(texts):
        size = np.maximum(np.diff(offsets), 1)

        def share(flags: np.ndarray, size: np.ndarray = size, offsets: np.ndarray = offsets) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

        found = [np.log1p(1000 * share(data == mark)) for mark in _MARKS]
        found += [share(np.isin(data, np.frombuffer(kind, np.uint8))) for kind in _KINDS]
        starts, ends = word_bounds(data, offsets)
        words = hash_words(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        count = np.maximum(np.diff(bounds), 1)
        text = np.repeat(np.arange(len(size)), np.diff(bounds))
        order = np.lexsort((words, text))
        same = lambda w, t: np.concatenate([[False], (w[1:] == w[:-1]) & (t[1:] == t[:-1])]) if len(w) else np.zeros(0, bool)
        per_word = lambda flags, at=text, n=count: np.bincount(at, flags, len(n)) / n
        length = (ends - starts).astype(float)
        repeated = per_word(same(words[order], text[order]))
        found += [np.log1p(np.diff(bounds)), per_word(length), np.sqrt(per_word(length**2)),
                  per_word(same(words, text)), repeated, repeated * np.log1p(count)]
        yield np.stack(found, axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is a positive."""
        return _sigmoid(_forward(self.weights, np.clip((features - self.mean) / self.scale, -8, 8))[1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d = weights
    hidden = np.tanh(x @ a + b)
    return hidden, hidden @ c + d


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None,
           steps: int, seed: int, hidden: int = 12) -> tuple[np.ndarray, ...]:
    """Minimise the non-negative risk, or, without a prior, tell positives from unlabelled text."""
    random = np.random.default_rng(seed)
    n = positive.shape[1]
    weights = [random.normal(0, n**-0.5, (n, hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
    x = np.concatenate([positive, unlabelled])
    p = len(positive)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h, z = _forward(tuple(weights), x)
        s = _sigmoid(z)
        grad = np.empty_like(z)
        if prior is None:
            grad[:p], grad[p:] = (s[:p] - 1) / p, s[p:] / len(unlabelled)
        else:
            loss = np.logaddexp(0, z)
            if loss[p:].mean() - prior * loss[:p].mean() >= 0:
                grad[:p], grad[p:] = -prior / p, s[p:] / len(unlabelled)
            else:  # negatives can't cost less than nothing: step back
                grad[:p], grad[p:] = prior * s[:p] / p, -s[p:] / len(unlabelled)
        back = np.outer(grad, weights[2]) * (1 - h**2)
        grads = [x.T @ back, back.sum(0), h.T @ grad, grad.sum(keepdims=True)]
        for i, g in enumerate(grads):
            g = g + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in unlabelled text, from scores that tell the two apart.

    Above a score that few negatives reach, unlabelled text is as frequent as
    its positives are: the least ratio of the two shares is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    slack = np.sqrt(np.log(20) / 2) * (len(positive)**-0.5 + len(unlabelled)**-0.5)
    p, u = above(positive), above(unlabelled)
    best = np.argmin((u + slack) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None,
                steps: int = 400, seed: int = 7) -> QualityModel:
    """Fit a model to the features of trusted positives and of unlabelled texts.

    ``prior`` is estimated on one half of both samples if it isn't given.
    Without positives or without unlabelled texts nothing can be learnt, and
    every text scores 0.5.
    """
    if not len(positive) or not len(unlabelled):
        n = _N_FEATURES
        return QualityModel(np.zeros(n), np.ones(n), (np.zeros((n, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), prior or 0.5)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    if prior is None:
        apart = _train(p[::2], u[::2], None, steps // 2, seed)
        rest = [x[1::2] if len(x) > 1 else x for x in (p, u)]
        prior = estimate_prior(*[_forward(apart, x)[1] for x in rest])
    return QualityModel(mean, scale, _train(p, u, prior, steps, seed), prior)


def _features(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample of rows with a column text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in text_features(batch.column("text")) for row in part]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["features"])

    rows = texts.select("text").mapInArrow(run, "features array<double>").toPandas()
    return np.array(rows["features"].tolist(), float).reshape(-1, _N_FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  prior: float | None = None, sample: int = 20_000) -> QualityModel:
    """Fit a model to documents that ``learn_from`` allows (all by default).

    Trusted positives are those that ``labels`` gives the label 1, unlabelled
    text is any; ``sample`` bounds both, chosen by hash. The class prior, if
    not given, is ``estimate_prior``'s: other labels than 1 are never used.
    Null ids, null labels and labels without a document are ignored. If no
    positive is left, every text scores 0.5.
    """
    may = F.lit(True) if learn_from is None else learn_from
    known = docs.where(may & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id"))
    draw = F.xxhash64(F.lit(5), "id")
    trusted = good.join(known.select("id"), "id", "left_semi").distinct().orderBy(draw).limit(sample)
    share = min(1.0, sample / max(1, known.count()))
    unlabelled = known.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample bounds what is broadcast.
    return fit_quality(_features(known.join(F.broadcast(trusted), "id", "left_semi")), _features(unlabelled), prior)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1; higher means likelier good.

    Only the text is looked at. Null and empty texts are scored alike. All
    rows and columns are kept; a column named like the score is replaced.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(part) for part in text_features(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], [*batch.schema.names, score_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{score_col}` double")
