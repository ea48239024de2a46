"""Similar sets: MinHash bands, and exact comparison inside buckets in groups of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has about so many members at most, and so many items in them; a task holds two blocks.
BLOCK = 1000
BLOCK_ITEMS = 2_000_000
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * M1
    x = (x ^ x >> np.uint64(27)) * M2
    return x ^ x >> np.uint64(31)


def with_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """(class_id, items) with the column ``bands``: a key for each band of ``rows`` MinHash values of the items."""
    seeds = np.random.default_rng(1).integers(0, 1 << 64, bands * rows, np.uint64)

    def keys(items: np.ndarray) -> np.ndarray:
        signature = np.full(bands * rows, 0xFFFFFFFFFFFFFFFF, np.uint64)
        for at in range(0, len(items), 4096):
            np.minimum(signature, mix(items[at : at + 4096, None] ^ seeds).min(0), out=signature)
        out = np.arange(bands, dtype=np.uint64)
        for column in signature.reshape(bands, rows).T:
            out = mix(out * M1 + column)
        return out.view(np.int64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys(x.values.to_numpy().view(np.uint64)) for x in batch["items"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "bands"])

    return sets.select("class_id", "items").mapInArrow(work, "class_id long, items array<long>, bands array<long>")


def linked_sets(sets: DataFrame, percent: float) -> DataFrame:
    """Links (u, v) between sets (class_id, items, bands) that share a band and are ``percent`` per cent alike, or hang together through others."""

    def work(group: pa.Table) -> pa.Table:
        group = group.sort_by("class_id")
        ids, side = group["class_id"].to_numpy(), group["side"].to_numpy()
        found = linked_in_group([x.values.to_numpy() for x in group["items"]], side, percent)
        return pa.table({"u": pa.array([ids[i] for i, _ in found], pa.int64()), "v": pa.array([ids[j] for _, j in found], pa.int64())})

    members = comparison_groups(sets.select("class_id", F.explode("bands").alias("bucket"), F.size("items").alias("size")))
    # Sets are shuffled: a checkpoint keeps size estimates from before the items were made, and these suggest a broadcast.
    groups = members.join(sets.select("class_id", "items").hint("merge"), "class_id").groupBy("bucket", "low", "high")
    return groups.applyInArrow(work, "u long, v long").distinct()


def comparison_groups(spots: DataFrame) -> DataFrame:
    """Which members meet in which group, from (class_id, bucket, size): bucket, class_id, low, high, side.

    ``size`` is the number of items of the member.
    Buckets of one member are left out, and of those with the same members
    one stays.  A large bucket has several blocks; every two of them meet in a
    group (bucket, low, high) of their own, on the sides 1 and 2.
    """
    buckets = spots.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("class_id") % (1 << 40)).alias("s"), F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.sum("size").alias("items")).where("n > 1")
    buckets = buckets.groupBy("n", "s", "low", "high").agg(F.min("bucket").alias("bucket"), F.max("items").alias("items"))
    members = spots.join(buckets.select("bucket", "n", "items"), "bucket")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.least(F.col("n"), F.col("items") / BLOCK_ITEMS))).cast("int")
    members = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("class_id", "bucket"), F.col("blocks")).cast("int"))
    members = members.select("bucket", "class_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    return members.select("bucket", "class_id", low.alias("low"), high.alias("high"), side.alias("side"))


def linked_in_group(sets: list[np.ndarray], side: np.ndarray, percent: float) -> list[tuple[int, int]]:
    """What hangs together in a group: pairs of the first position and each other one.

    Two members are compared unless they hang together already, or both lie
    on side 1 or both on side 2 (another group compares those).
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    inside = np.zeros(int(number.max()) + 1, np.int32)
    label = np.arange(len(sets))
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        wanted = (label[rest] != label[i]) & ((side[rest] != side[i]) | (side[i] == 0))
        if not wanted.any():
            continue
        own = number[starts[i] : starts[i] + sizes[i]]
        inside[own] = 1
        common = np.add.reduceat(inside[number[starts[i + 1] :]], starts[rest] - starts[i + 1])
        inside[own] = 0
        for j in np.flatnonzero(wanted & (100 * common >= percent * (sizes[rest] + sizes[i] - common))) + i + 1:
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
        label = np.array([root(k) for k in range(len(sets))])
    return [(root(k), k) for k in range(len(sets)) if root(k) != k]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
