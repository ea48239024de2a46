"""Communities against a plain sequential Louvain search."""

import os
import random
from collections import defaultdict

import pytest

from threadlens.operators.communities import find_communities, reply_communities

BRAND = "1287744903"


def modularity(links, label):
    total = sum(links.values())
    inside, size = defaultdict(float), defaultdict(float)
    for (a, b), w in links.items():
        size[label[a]] += w
        size[label[b]] += w
        if label[a] == label[b]:
            inside[label[a]] += w
    return sum(inside[c] / total - (size[c] / (2 * total)) ** 2 for c in size)


def louvain(links):
    """Move one node at a time to where it gains most, then merge, until nothing changes."""
    label = {v: v for pair in links for v in pair}
    now = dict(links)
    while True:
        near, degree = defaultdict(dict), defaultdict(float)
        for (a, b), w in now.items():
            degree[a] += w
            degree[b] += w
            if a != b:
                near[a][b] = near[b][a] = w
        own, size, twice = {v: v for v in degree}, dict(degree), sum(degree.values())
        again = True
        while again:
            again = False
            for v in degree:
                size[own[v]] -= degree[v]
                to = defaultdict(float, {own[v]: 0.0})
                for u, w in near[v].items():
                    to[own[u]] += w
                gain = {c: to[c] - degree[v] * size[c] / twice for c in to}
                best = max(gain, key=gain.get)
                best = best if gain[best] > gain[own[v]] + 1e-9 else own[v]
                again |= best != own[v]
                own[v] = best
                size[best] += degree[v]
        moved = len(set(own.values())) < len(own)
        label = {v: own[c] for v, c in label.items()}
        merged = defaultdict(float)
        for (a, b), w in now.items():
            merged[tuple(sorted((own[a], own[b])))] += w
        now = merged
        if not moved:
            return label


def test_planted_circles_are_found(spark):
    rng = random.Random(4)
    links = [(10 * c + i, 10 * c + j, 5) for c in range(8) for i in range(10) for j in range(i) if rng.random() < 0.8]
    links = [(min(a, b), max(a, b), w) for a, b, w in links] + [(10 * c, 10 * c + 10, 1) for c in range(7)]
    members, quality = find_communities(spark.createDataFrame(links, "a long, b long, w long"))
    assert {r["node"]: r["community"] for r in members.collect()} == {v: v // 10 * 10 for v in range(80)} and quality > 0.8
    none, quality = find_communities(spark.createDataFrame([], "a long, b long, w long"))
    assert none.count() == 0 and quality == 0
