"""Operators on embeddings against plain numpy, on made-up vectors and on the given tables."""

import hashlib
import math
import os

import numpy as np
import pytest
from conftest import data_dir

from threadlens.llm import clustering, jobs, near_vectors, vectors, whitening

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, n string"  # the last names clash with results
ODD = [None, [], [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.1] * 63, [0.0] * 64, [0.1] * 63]


def crowded(rng, n):
    """Made-up unit vectors, a good part of them in crowds of near copies, some repeated, some unusable."""
    points = rng.normal(size=(n, 64))
    for _ in range(6):
        at = rng.choice(n, n // 10, replace=False)
        points[at] = points[at[0]] + rng.normal(size=(len(at), 64)) * rng.choice([0.05, 0.12])
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = [(i, p.astype(np.float32).tolist(), int(rng.integers(2)), "x", "x") for i, p in enumerate(points)]
    rows += [(n + i, rows[i % 7][1], rows[i % 7][2], "x", "x") for i in range(40)] + rows[:3]
    rows += [(2 * n + i, v, 1, "x", "x") for i, v in enumerate(ODD)] + [(3 * n, rows[0][1], None, "x", "x")]
    return [*rows, (None, rows[1][1], 1, "x", "x")]


def usable(v, length=None):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and len(v) == (length or len(v))


def brute_links(rows, least=0.98):
    ids = [i for i, r in enumerate(rows) if r[0] is not None and r[2] is not None and usable(r[1]) and any(r[1])]
    near = {i: set() for i in range(len(rows))}
    for space in {(rows[i][2], len(rows[i][1])) for i in ids}:
        at = [i for i in ids if (rows[i][2], len(rows[i][1])) == space]
        x = np.array([rows[i][1] for i in at], float)
        norm = np.sqrt((x * x).sum(axis=1))
        for i, row in zip(at, x @ x.T / norm / norm[:, None] >= least):
            near[i] = {at[j] for j in np.flatnonzero(row)} - {i}
    out, seen = {}, set()
    for i in near:
        if i in seen:
            continue
        group, new = {i}, {i}
        while new:
            new = {k for j in new for k in near[j]} - group
            group |= new
        seen |= group
        smallest = min((rows[j][0] for j in group), key=lambda v: (v is None, v))
        out |= {j: (rows[j][0], len(near[j]), smallest, smallest == rows[j][0]) for j in group}
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("cell", [60, near_vectors.CELL])
def test_metric_join_matches_all_pairs(spark, monkeypatch, cell):
    rows = crowded(np.random.default_rng(cell), 1200)
    for name, value in (("CELL", cell), ("BLOCK", cell)):
        monkeypatch.setattr(near_vectors, name, value)
    found = near_vectors.link_groups(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, found), key=repr) == brute_links(rows)


def test_near_embeddings_of_the_tables(spark):
    tables = os.path.join(data_dir(), "odd")
    rows = [tuple(r) for r in spark.read.parquet(tables + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, jobs.near_embedding_groups(spark, tables).collect()), key=repr) == brute_links(rows)


def test_pivots_keep_their_distance():
    rng = np.random.default_rng(2)
    points = near_vectors.unit(np.concatenate([rng.normal(size=(50, 8)), np.ones((50, 8)) + rng.normal(size=(50, 8)) * 0.01]))
    pivots = near_vectors.choose_pivots(points, 20, 0.2)
    apart = near_vectors.distances(pivots, pivots)[np.triu_indices(len(pivots), 1)]
    assert apart.min() > 0.4 and near_vectors.distances(pivots[:1], near_vectors.unit([[1] * 8])) < 0.1  # the crowd comes first


def brute_clusters(points, k=16, rounds=3):
    """points: (vec_id, list of whole numbers)."""
    draw = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    places = np.array([x for _, x in sorted(points, key=lambda p: (draw(p[0]), p[1]))[:k]])
    x = np.array([p[1] for p in points])
    assign = lambda: ((x[:, None] - places) ** 2).sum(axis=2)
    for _ in range(rounds):
        near = assign().argmin(axis=1)
        places = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else places[c] for c in range(len(places))])
    far = assign()
    return far.argmin(axis=1), far.min(axis=1), places


@pytest.mark.parametrize("source", ["made up", "odd", "few"])
def test_clusters_match_plain_k_means(spark, source, scratch):
    tables = os.path.join(data_dir(), "odd")
    if source != "odd":
        tables = scratch
        rows = crowded(np.random.default_rng(4), 900)[: 7 if source == "few" else -1]
        spark.createDataFrame(rows, VECTORS).write.parquet(tables + "/embeddings.parquet")
    rows = spark.read.parquet(tables + "/embeddings.parquet").select("vec_id", "embedding").collect()
    points = [(i, np.floor(np.array(v, float) * 64).astype(int).tolist()) for i, v in rows if usable(v, 64)]
    near, far, places = brute_clusters(points)
    inertia = np.bincount(near, far, len(places)).astype(int)
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    expected = [(i, int(c), int(d), int(inertia[c]), int(far.sum()), digest[c]) for (i, _), c, d in zip(points, near, far)]
    assert sorted(map(tuple, jobs.embedding_clusters(spark, tables).collect())) == sorted(expected)


def test_orchard_search_finds_the_nearest_with_ties():
    rng = np.random.default_rng(6)
    places, points = rng.integers(-3, 4, (40, 3)), rng.integers(-4, 5, (3000, 3))
    found, distance = clustering.Centroids(places).nearest(points)
    far = ((points[:, None] - places) ** 2).sum(axis=2)
    assert (found == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def check_whitening(rows, got):
    x = np.array([[math.floor(256 * c) for c in v] for _, v in rows], dtype=np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    _, singular, right = np.linalg.svd(centred, full_matrices=False)
    by_row = {}
    for r in got:
        by_row.setdefault(r["vec_id"], {})[r["component"]] = r
    assert len(by_row) == len(rows)
    for (i, _), point in zip(rows, x):
        for c, r in by_row[i].items():
            white = (point - sums / n) @ right[c - 1] / (singular[c - 1] / n**0.5)
            sign = np.sign(right[c - 1] @ (x[0] - sums / n)) * np.sign(by_row[rows[0][0]][c]["whitened"])
            assert r["n"] == n and r["deviation"] == sum((n * a - b) ** 2 for a, b in zip(point.tolist(), sums.tolist()))
            assert abs(r["whitened"] - sign * white) < 1e-8 and r["identity_error"] < 1e-9
            assert abs(r["explained"] - singular[c - 1] ** 2 / (singular**2).sum()) < 1e-12
    return by_row


def test_whitening_matches_singular_values(spark, scratch):
    rng = np.random.default_rng(8)
    # Made-up vectors with a constant dimension, one dimension that copies another, and very uneven spreads.
    points = rng.normal(size=(700, 64)) * np.geomspace(300, 0.01, 64)
    points[:, 5], points[:, 7] = 2.0, points[:, 6]
    rows = [(i, p.tolist(), 1, "x", "x") for i, p in enumerate(points)]
    rows += [(1000 + i, points[3].tolist(), 1, "x", "x") for i in range(300)]
    spark.createDataFrame(rows + [(5000 + i, v, 1, "x", "x") for i, v in enumerate(ODD) if not usable(v, 64)], VECTORS.replace("float", "double")).write.parquet(scratch + "/embeddings.parquet")
    by_row = check_whitening([r[:2] for r in rows], jobs.whitened_embeddings(spark, scratch).collect())
    assert set(by_row[0]) == {1, 2, 3, 4}
    given = os.path.join(data_dir(), "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(given + "/embeddings.parquet").select("vec_id", "embedding").collect()]
    check_whitening(rows, jobs.whitened_embeddings(spark, given).collect())


def test_vector_operators_on_no_and_on_equal_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vectors.commonest_length(none, "embedding") == 0
    assert near_vectors.link_groups(none).count() == 0
    assert clustering.cluster(vectors.on_grid(none, "embedding", 64, 64))[0].count() == 0
    same = vectors.on_grid(spark.createDataFrame([(i, [1.0, 2.0], 1, "x", "x") for i in range(3)], VECTORS), "embedding", 2, 256)
    fitted = whitening.fit(same)
    assert whitening.fit(same.limit(0)) is None and whitening.identity_error(same, fitted, 4) == 0
    assert {(r["deviation"], *r["whitened"]) for r in whitening.apply(same, fitted, 4).collect()} == {(0, None, None)}
