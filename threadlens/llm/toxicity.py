"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the character n-grams it holds, lower-cased and
hashed.  Each has the log ratio r of its smoothed share among toxic
documents to that among the others; n-grams too rare or too even are left out.
A logistic regression is then fitted on the features scaled by r.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import labelled_sample
from threadlens.session import cut_lineage

ORDERS = (4, 5)
BITS = 20
_BLOCK = 1 << 20


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text, in blocks; spaces surround the text."""
    text = f" {(text or '').lower()} "
    for at in range(0, len(text), _BLOCK):
        c = np.frombuffer(text[at : at + _BLOCK + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in ORDERS:
            if len(c) >= n:
                h = np.full(len(c) - n + 1, n, np.uint32)
                for k in range(n):
                    h = (h ^ c[k : len(c) - n + 1 + k]) * np.uint32(0x9E3779B1)
                yield (h ^ h >> np.uint32(15)) >> np.uint32(32 - BITS)


@dataclass
class ToxicityModel:
    """Weight of each hashed n-gram (0: not used), and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        used = [h[self.weights[h] != 0] for h in grams(text)]
        x = self.bias + (float(self.weights[np.unique(np.concatenate(used))].sum()) if used else 0.0)
        return 1 / (1 + float(np.exp(-np.clip(x, -500, 500))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, toxic, clean): in how many of a task's documents each n-gram occurs."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            seen[label, np.unique(np.concatenate([*grams(text), np.zeros(0, np.uint32)]))] += 1
    at = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_pydict({"gram": at, "toxic": seen[1, at], "clean": seen[0, at]})


def _fit(rows: list[tuple[np.ndarray, int]], ratio: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features scaled by ``ratio``, by accelerated gradient descent."""
    sizes = np.array([len(f) for f, _ in rows])
    doc = np.repeat(np.arange(len(rows)), sizes)
    col = np.concatenate([f for f, _ in rows]) if len(rows) else np.zeros(0, np.int64)
    y = np.array([label for _, label in rows], float)
    value = ratio[col]
    # The largest row norm bounds the curvature, which gives the step size.
    rate = 1 / (0.25 * (np.bincount(doc, value**2, len(rows)).max() + 1) + penalty)
    w, b = np.zeros(len(ratio)), 0.0
    ahead, ahead_b = w, b
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(doc, value * ahead[col], len(rows)) + ahead_b, -500, 500)))
        error = (p - y) / len(rows)
        new = ahead - rate * (np.bincount(col, value * error[doc], len(ratio)) + penalty * ahead)
        new_b = ahead_b - rate * error.sum()
        ahead, ahead_b = new + t / (t + 3) * (new - w), new_b + t / (t + 3) * (new_b - b)
        w, b = new, new_b
    return w * ratio, b


def train(documents: DataFrame, labels: DataFrame, sample: int = 16_000, min_docs: int = 10, min_ratio: float = 1.0, penalty: float = 1e-4, steps: int = 400) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``sample`` labelled documents outside the held-out fifth.

    N-grams in fewer than ``min_docs`` of them, or with a log-count ratio
    below ``min_ratio`` either way, are not used.  Without labels of both
    sorts every text scores the share of toxic ones (0.5 if there is none).
    """
    texts = cut_lineage(labelled_sample(documents, labels, "toxic", sample))
    sums = texts.mapInArrow(_count, "gram long, toxic long, clean long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    got = sums.where(F.col("toxic") + F.col("clean") >= min_docs).toArrow()
    n = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    weights = np.zeros(1 << BITS)
    if len(n) < 2:
        return ToxicityModel(weights, {0: -10.0, 1: 10.0}.get(next(iter(n), None), 0.0))
    gram, toxic, clean = (got[c].to_numpy() for c in ("gram", "toxic", "clean"))
    ratio = np.log((toxic + 1) / (n[1] + 2)) - np.log((clean + 1) / (n[0] + 2))
    gram, ratio = gram[abs(ratio) >= min_ratio], ratio[abs(ratio) >= min_ratio]
    column = np.full(1 << BITS, -1, np.int64)
    column[gram] = np.arange(len(gram))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(column[np.concatenate([*grams(t), np.zeros(0, np.uint32)])]) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"features": pa.array([f[f >= 0].tolist() for f in found], pa.list_(pa.int32())), "label": batch["label"].cast(pa.int32())})

    rows = [(np.array(r["features"], np.int64), r["label"]) for r in texts.mapInArrow(used, "features array<int>, label int").toArrow().to_pylist()]
    weights[gram], bias = _fit(rows, ratio, penalty, steps)
    return ToxicityModel(weights, float(bias))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every document, from its whole text; a NULL text is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
