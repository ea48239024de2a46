"""k-means over whole-numbered vectors, with the nearest centroid found by Orchard's search.

Every centroid has a list of all centroids sorted by their distance from it.
A vector walks along the list of the closest centroid it knows and jumps to another
list as soon as that centroid is closer.  It stops at the first entry that lies strictly
beyond twice its own distance: by the triangle inequality nothing further on can be closer.
All arithmetic is in 64-bit integers, so results are exact and the same on every run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.vectors import add_up, numbered_rows

CELLS = 1 << 22  # entries of the table of visited centroids that a task holds at once


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class Centroids:
    """Centroids with their sorted neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.int64)
        between = np.array([squares(self.places - p) for p in self.places])
        self.lists = np.argsort(between, axis=1, kind="stable")
        # Beyond twice a distance is beyond four times its square; the quarter, rounded up, can't overflow.
        self.quarter = -(-between // 4)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every point, the smaller one in a tie, and the squared distance."""
        step = max(1, CELLS // len(self.places))
        found = [self._walk(points[at : at + step].astype(np.int64)) for at in range(0, max(len(points), 1), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, n = len(self.places), len(points)
        best, distance = np.zeros(n, np.int64), squares(points - self.places[0])
        position, visited = np.zeros(n, np.int64), np.zeros((n, k), bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            candidate = self.lists[best[walking], position[walking]]
            in_reach = self.quarter[best[walking], candidate] <= distance[walking]
            walking, candidate = walking[in_reach], candidate[in_reach]
            position[walking] += 1
            new = ~visited[walking, candidate]
            who, candidate = walking[new], candidate[new]
            visited[who, candidate] = True
            d = squares(points[who] - self.places[candidate])
            closer = (d < distance[who]) | ((d == distance[who]) & (candidate < best[who]))
            who = who[closer]
            best[who], distance[who], position[who] = candidate[closer], d[closer], 0
            walking = walking[position[walking] < k]
        return best, distance


def _points(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, dimensions = centroids.places.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            points = _points(batch["x"], dimensions)
            cluster, _ = centroids.nearest(points)
            order = np.argsort(cluster, kind="stable")
            numbers, starts = np.unique(cluster[order], return_index=True)
            if len(numbers):
                total[numbers, 1:] += np.add.reduceat(points[order].astype(np.int64), starts)
                total[:, 0] += np.bincount(cluster, minlength=k)
        yield numbered_rows(total)

    total = add_up(vectors.select("x").mapInArrow(sums, "i int, row array<long>"), (k, dimensions + 1))
    count = total[:, :1]
    return Centroids(np.where(count > 0, total[:, 1:] // np.maximum(count, 1), centroids.places))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster (vec_id, x array<int>); all vectors have the same length.

    The first centroids are the ``k`` vectors whose ids have the smallest
    SHA-256 together with the seed, so any run picks the same; fewer vectors make
    fewer centroids.  Returns (vec_id, cluster, distance), one row per
    vector, and the centroids.  Distances are squared.  Repeated rows count
    as often as they occur, and vectors without an id take part too, but start no
    cluster as long as others can.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "x").limit(k).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = Centroids(np.array([row["x"] for row in first]))
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = centroids.nearest(_points(batch["x"], centroids.places.shape[1]))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "x").mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids.places


cloudpickle.register_pickle_by_value(sys.modules[__name__])
