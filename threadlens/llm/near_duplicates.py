"""Near-duplicate documents by circulant MinHash, banding and exact verification.

1. Each text becomes its set of distinct word shingles.  Texts with equal sets form a class.
2. A class's signature comes from two permutations: the first places every shingle
   on a circle, the second gives each place a value, and coordinate k is the smallest value
   k places further on.  One table lookup per shingle yields all coordinates.
3. Classes that agree in a band of coordinates share a bucket.  Each bucket is
   one group of texts, in which the exact similarity decides; comparisons end
   once its members hang together, and each is linked to the first one it hangs together with.
   Buckets with the same members are compared once, and large buckets are
   dealt out in pairs of blocks, so that a task holds two blocks at most, by number and by length of texts.
4. Links are followed to connected components.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.common import hash64, unused_name
from threadlens.operators.graph import connected_components
from threadlens.operators.similarity import M1, comparison_groups, linked_in_group, mix
from threadlens.session import cut_lineage

# A pair at similarity 0.8 shares no band with probability (1 - 0.8**4)**32, about 5e-8.
BANDS, ROWS = 32, 4
PLACES = 20  # the circle has 2**20 places


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; fewer words are one shingle, none give none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.array(hash64(words), np.uint64)
    size = min(size, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out + h[k : len(h) - size + 1 + k])
    return np.unique(out)


class Circle:
    """The second permutation, laid out so that all coordinates of a place are neighbours."""

    def __init__(self):
        values = np.random.default_rng(1).permutation(1 << PLACES).astype(np.uint32)
        self.rows = np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: BANDS * ROWS]]), BANDS * ROWS)

    def bands(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key per band of the signature."""
        places = (mix(shingle_hashes) >> np.uint64(64 - PLACES)).astype(np.int64)
        signature = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(places), 4096):
            np.minimum(signature, self.rows[places[at : at + 4096]].min(0), out=signature)
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in signature.reshape(BANDS, ROWS).T.astype(np.uint64):
            keys = mix(keys * M1 + column)
        return keys.view(np.int64)


def _sketch(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circle = Circle()
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                s = shingles(text, size)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, circle.bands(s) if len(s) else None))
            n, key, bands = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "bands"]
            )

    return work


def _links(size: int, percent: int):
    def work(group: pa.Table) -> pa.Table:
        group = group.sort_by("class_id")
        ids, side = group["class_id"].to_numpy(), group["side"].to_numpy()
        found = linked_in_group([shingles(t, size) for t in group["text"].to_pylist()], side, percent)
        return pa.table({"u": pa.array([ids[i] for i, _ in found], pa.int64()), "v": pa.array([ids[j] for _, j in found], pa.int64())})

    return work


def _rows_and_groups(documents: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row (doc_id, text_key, n_shingles, set_key), and the group of every set_key: set_key, first.

    A row is known by its id and the hash of its text.  ``first`` is the
    group's first row (no_id, id, text_key): the one with the smallest id; rows without an id come last.
    """
    if not isinstance(documents.schema["doc_id"].dataType, T.IntegralType):
        raise TypeError("doc_id must be a whole number; number the documents first")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    seen = cut_lineage(docs.mapInArrow(_sketch(shingle), "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key")
    classes = seen.where("set_key is not null").groupBy("set_key").agg(F.min(row).alias("first"), F.min("bands").alias("bands"), F.first("n_shingles").alias("size"))
    # The checkpoint fixes the numbers.
    classes = cut_lineage(classes.withColumn("class_id", F.monotonically_increasing_id()))

    members = comparison_groups(classes.select("class_id", F.explode("bands").alias("bucket"), "size"))
    members = members.join(classes.select("class_id", "first.id", "first.text_key"), "class_id")
    # One text for each class, also if its first row is repeated.
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key", "text")
    texts = texts.join(members.select("id", "text_key").distinct(), ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"])
    texts = texts.join(members, ["id", "text_key"]).select("bucket", "low", "high", "side", "class_id", "text")
    links = texts.groupBy("bucket", "low", "high").applyInArrow(_links(shingle, percent), "u long, v long")

    links = cut_lineage(links.distinct())
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    groups = classes.join(connected_components(both), F.col("class_id") == F.col("node"), "left").select("set_key", "first", F.coalesce("component", "class_id").alias("component"))
    groups = cut_lineage(groups)
    firsts = groups.groupBy("component").agg(F.min("first").alias("first"))
    return seen.drop("bands"), groups.select("set_key", "component").join(firsts, "component").select("set_key", "first")


def find_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike (Jaccard), directly or through others.

    Returns one row per document: doc_id, n_shingles, component_id (smallest
    id in its group) and kept (its id is that one).  Documents without words
    are alone.  Ids are whole numbers; others are refused.  Rows without an id get no component and are kept.  If an id
    repeats, each of its rows has the result of its own text.
    """
    seen, groups = _rows_and_groups(documents, shingle, percent)
    out = seen.join(groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def first_of_each_group(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    It is the one with the smallest id; a document without an id stays only if
    none in its group has one.  Rows that repeat both id and text are one document.
    """
    seen, groups = _rows_and_groups(documents, shingle, percent)
    is_first = F.col("first.no_id").eqNullSafe(F.col("doc_id").isNull()) & (F.col("first.id") == F.coalesce("doc_id", F.lit(0))) & (F.col("first.text_key") == F.col("text_key"))
    judged = seen.join(groups, "set_key", "left").select("doc_id", "text_key", (F.col("first").isNull() | is_first).alias("stays"))
    rows = judged.groupBy("doc_id", "text_key").agg(F.min("stays").alias("stays"), F.count(F.lit(1)).alias("n"))
    own_id, own_key, own_stays = (unused_name(documents, name) for name in ("_row_id", "_row_key", "_stays"))
    # Only rows that don't simply stay are listed: those to drop, and those to keep once.
    marked = cut_lineage(rows.where("not stays or n > 1").select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("stays").alias(own_stays)))
    same = documents["doc_id"].cast("long").eqNullSafe(F.col(own_id)) & (F.xxhash64(documents["text"]) == F.col(own_key))
    single = documents.join(marked, same, "left_anti")
    repeated = marked.where(F.col(own_stays))
    if repeated.isEmpty():
        return single.select(*documents.columns)
    once = documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once).select(*documents.columns)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
