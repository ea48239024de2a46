"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, 0 to 3 bytes long, with counts
of the byte that followed.  The cost of a byte is its code length under the
longest context known; a byte that never followed there pays the escape
probability (method C: distinct followers / (all + distinct followers)) and is coded
in the next shorter context, at last uniformly over 256 bytes.  The language
with the shortest code for the whole text wins.  The counts are frozen after
training, so the costs are laid out once as a table (context, byte, language)
and scoring is a lookup per byte.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import DRAWS, broadcast_within, draw, held_out
from threadlens.session import cut_lineage

ORDER = 3
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_PAD = b"\n" * ORDER
_BLOCK = 1 << 20


@dataclass
class LanguageModel:
    """Languages and the counts (language, packed context, context length, byte, times)."""

    languages: list[str]
    counts: np.ndarray
    _tables: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"languages": self.languages, "counts": self.counts, "_tables": None}

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(context -> node, byte -> column, cost[node, column, language] in nats)."""
        if self._tables is None:
            lang, ctx, size, byte, times = self.counts.astype(np.int64).T
            seen = np.unique(byte)
            column = np.full(256, len(seen), np.int64)
            column[seen] = np.arange(len(seen))
            node_of = np.zeros((256, 256, 256), np.int32)
            keys = np.unique(size << 24 | ctx)
            keys = np.concatenate([[0], keys[keys > 0]])
            parent = np.zeros(len(keys), np.int64)
            for node, key in enumerate(keys.tolist()):
                a, b, c, n = key >> 16 & 255, key >> 8 & 255, key & 255, key >> 24
                where = [(), (slice(None), slice(None), c), (slice(None), b, c), (a, b, c)][n]
                if n:
                    parent[node] = node_of[a, b, c]
                    node_of[where] = node
            cost = np.full((len(keys), len(seen) + 1, len(self.languages)), np.log(256.0), np.float32)
            at = np.searchsorted(keys, size << 24 | ctx)
            total = np.zeros((len(keys), len(self.languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, (at, lang), times)
            np.add.at(kinds, (at, lang), 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log(kinds / (total + kinds)), 0.0)
            for n in range(ORDER + 1):
                nodes = np.flatnonzero(keys >> 24 == n)
                if n:
                    cost[nodes] = cost[parent[nodes]]
                cost[nodes] += escape[nodes][:, None, :]
                of = size == n
                cost[at[of], column[byte[of]], lang[of]] = -np.log(times[of] / (total + kinds)[at[of], lang[of]])
            self._tables = node_of.reshape(-1), column, cost.reshape(-1, len(self.languages))
        return self._tables

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language, in nats."""
        node_of, column, cost = self.tables()
        width = len(cost) // (int(node_of.max()) + 1)
        out = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            for at in range(0, len(text), _BLOCK):
                before = text[max(0, at - ORDER) : at]
                b = np.frombuffer((_PAD + before)[-ORDER:] + text[at : at + _BLOCK], np.uint8).astype(np.int32)
                context = b[:-3] << 16 | b[1:-2] << 8 | b[2:-1]
                rows = node_of[context] * width + column[b[3:]]
                out[i] += cost[rows].sum(0, dtype=np.float64)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and posterior probability (equal priors) of each text; 'und' and 0 without a letter."""
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            nats = self.code_lengths([texts[i].encode("utf-8", "surrogatepass") for i in known])
            best = nats.argmin(1)
            share = 1 / np.exp(np.maximum(nats.min(1, keepdims=True) - nats, -700)).sum(1)
            for i, k, p in zip(known, best.tolist(), share.tolist(), strict=True):
                langs[i], scores[i] = self.languages[k], min(p, 1.0)
        return langs, scores


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, times) over a task's texts; a gram is 3 context bytes and the byte that follows."""
    sums: dict[str, dict[int, int]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            b = np.frombuffer(_PAD + (text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
            grams, times = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
            of = sums.setdefault(lang, {})
            for g, n in zip(grams.tolist(), times.tolist(), strict=True):
                of[g] = of.get(g, 0) + n
    for lang, of in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(of), pa.string()), "gram": pa.array(list(of), pa.int64()), "times": pa.array(list(of.values()), pa.int64())})


def train(documents: DataFrame, sample: int = 1000, min_times: int = 2) -> LanguageModel:
    """Learn from ``sample`` documents per language outside the held-out fifth.

    Documents with the smallest hashes of their ids are taken.  Bytes are
    counted in Spark; contexts of three bytes need ``min_times`` occurrences.
    The driver receives the counts, whose number the sample bounds.
    """
    known = documents.select("doc_id", "lang").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # Of each language twice as many as needed are ranked, however many it has.
    sizes = cut_lineage(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    few = known.join(broadcast_within(sizes, 100_000), "lang").where(draw().cast("double") * F.col("n") < 2.0 * sample * DRAWS)
    order = Window.partitionBy("lang").orderBy(draw(), "doc_id")
    chosen = few.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample).select("doc_id", "lang")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    grams = texts.mapInArrow(_count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    got = grams.toArrow()
    languages = sorted(set(got["lang"].to_pylist()))
    lang = np.searchsorted(languages, got["lang"].to_pylist()) if languages else np.zeros(0, np.int64)
    gram, times = got["gram"].to_numpy(), got["times"].to_numpy()
    parts = []
    for n in range(ORDER + 1):
        # Drop the bytes before the context and sum what has become equal.
        key = lang.astype(np.int64) << 32 | gram & ((1 << 8 * (n + 1)) - 1)
        uniq, inverse = np.unique(key, return_inverse=True)
        total = np.bincount(inverse, times, len(uniq)).astype(np.int64)
        if n == ORDER:
            of_context = np.unique(uniq >> 8, return_inverse=True)[1]
            keep = np.bincount(of_context, total)[of_context] >= min_times if len(uniq) else slice(None)
            uniq, total = uniq[keep], total[keep]
        parts.append(np.stack([uniq >> 32, uniq >> 8 & 0xFFFFFF, np.full(len(uniq), n), uniq & 255, total], 1))
    return LanguageModel(languages, np.concatenate(parts).astype(np.int32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its whole text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {doc_id}, lang_pred string, score double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
