"""Quality by pairwise ranking: a Bradley-Terry model learned from preference pairs.

A document's strength is a weighted sum of features of its text.  In a pair
of a good and a poor document the good one wins with the logistic
probability of the difference in strength; the weights minimise the logistic loss on feature
differences.  A quantile of the strengths then parts good from poor.  All labelled documents
take part in both: Spark deals them into slots, in which every good one meets every poor one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import known_labels
from threadlens.session import cut_lineage

# The score at which a document counts as good.
THRESHOLD = 0.3
# Byte classes whose shares of a text are features.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|<>{}[]=/\\_", b"!?", b".,;:", b"\n", b" "]
_CLASS = np.array([[b in c for c in CLASSES] for b in range(256)], float)
N_FEATURES = 2 * len(CLASSES) + 7
_BLOCK = 1 << 20
# Documents that meet in a slot, and how many of the rarer label it has at least, on average.
SLOT = 500
RARER = 16


def features(text: str | None) -> np.ndarray:
    """Features of a whole text: shares of byte classes, word and line statistics."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(256)
    for at in range(0, len(data), _BLOCK):
        counts += np.bincount(np.frombuffer(data[at : at + _BLOCK], np.uint8), minlength=256)
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    shares = counts @ _CLASS / max(len(data), 1)
    more = [
        np.log1p(len(words)),
        np.log1p(min(len(words), 20)),
        len(data) / n / 10,
        len(set(words)) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        np.log1p(len(words) / max(len(lines), 1)),
        float(not words),
    ]
    return np.concatenate([shares, np.sqrt(shares), more])


@dataclass
class RankingModel:
    """Feature scaling, weights and the strength that parts good from poor."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Strengths as values from 0 to 1; the cut becomes ``THRESHOLD``."""
        z = self.strength(x) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _measured(documents: DataFrame) -> DataFrame:
    """(doc_id, x): the features of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "x": pa.array(x, pa.list_(pa.float64()))})

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, x array<double>")


def _total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``part`` makes of the batches of ``rows``; empty without rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"v": pa.array([part(batch).tolist()], pa.list_(pa.float64()))})

    sums = rows.mapInArrow(work, "v array<double>").select(F.posexplode("v").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    return np.array([r["v"] for r in sorted(sums.collect())])


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    x, label = _rows(batch["x"]), batch["label"].to_numpy()
    return np.concatenate([[len(x), (label == 1).sum(), (label == 0).sum()], x.sum(0), (x * x).sum(0)])


def _slots(known: DataFrame, n: int, good: int, poor: int) -> DataFrame:
    """Documents dealt into slots by their ids: (good, poor), the features of each side; a rare label is dealt several times."""
    slots = -(-n // SLOT)
    copies = -(-RARER * slots // min(good, poor))
    times = F.when(F.col("label") == int(good <= poor), copies).otherwise(1)
    dealt = known.select("doc_id", "x", "label", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    side = lambda label: F.collect_list(F.when(F.col("label") == label, F.col("x")))
    return dealt.groupBy(F.pmod(F.xxhash64("doc_id", "copy"), F.lit(slots)).alias("slot")).agg(side(1).alias("good"), side(0).alias("poor")).drop("slot")


def _compare(model: RankingModel, batch: pa.RecordBatch) -> np.ndarray:
    """Over all pairs of each slot: their number, the logistic loss, its falling direction and its curvature."""
    out = np.zeros(2 + N_FEATURES + N_FEATURES**2)
    for good, poor in zip(batch["good"], batch["poor"]):
        g, p = ((_rows(side.values) - model.mean) / model.spread for side in (good, poor))
        gap = (g @ model.weights)[:, None] - p @ model.weights
        lose = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
        bend = lose * (1 - lose)
        across = g.T @ bend @ p
        curve = (g.T * bend.sum(1)) @ g + (p.T * bend.sum(0)) @ p - across - across.T
        out += np.concatenate([[gap.size, np.logaddexp(0, -gap).sum()], lose.sum(1) @ g - lose.sum(0) @ p, curve.ravel()])
    return out


def train(documents: DataFrame, labels: DataFrame, penalty: float = 1e-4, steps: int = 50) -> RankingModel:
    """Learn ``labels.quality`` from all labelled documents outside the held-out fifth.

    Newton steps, halved where the loss would rise, find the weights; each is one pass over the
    slots.  The cut is the quantile of all strengths at the share of poor documents (beyond
    100,000 documents its rank may be off by one in 100,000).
    """
    known = cut_lineage(_measured(documents).join(known_labels(labels, "quality"), "doc_id"))
    model = RankingModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 5.0)
    sums = _total(known, _moments)
    if not len(sums):
        return model
    n, good, poor = map(int, sums[:3])
    if not good or not poor:
        # Nothing to compare: every text gets the side that all labels are on.
        model.cut = -5.0 if good else 5.0
        return model
    model.mean, squares = sums[3:].reshape(2, -1) / n
    spread = np.sqrt(np.maximum(squares - model.mean**2, 0))
    model.spread = np.where(spread > 1e-6, spread, 1.0)

    slots = cut_lineage(_slots(known, n, good, poor))
    best, least, step = model.weights, np.inf, np.zeros(N_FEATURES)
    for _ in range(steps):
        got = _total(slots, lambda batch: _compare(model, batch))
        loss = got[1] / got[0] + penalty / 2 * model.weights @ model.weights
        if loss > least:
            step = step / 2
        else:
            best, least = model.weights, loss
            fall = got[2 : 2 + N_FEATURES] / got[0] - penalty * best
            step = np.linalg.solve(got[2 + N_FEATURES :].reshape(N_FEATURES, -1) / got[0] + penalty * np.eye(N_FEATURES), fall)
            if fall @ step < 1e-7:
                break
        model.weights = best + step
    model.weights = best

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"s": pa.array(model.strength(_rows(batch["x"])))})

    around = [(poor - 0.5) / n, min((poor + 0.5) / n, 1.0)]
    model.cut = float(np.mean(known.select("x").mapInArrow(strengths, "s double").agg(F.percentile_approx("s", around, 100_000)).first()[0]))
    return model


def score(documents: DataFrame, model: RankingModel) -> DataFrame:
    """doc_id and quality (0 to 1) of every document, from its whole text; a NULL text is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t) for t in batch["text"].to_pylist()]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(shared.value.score(x))})

    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
