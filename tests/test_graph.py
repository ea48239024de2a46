"""Reply-network jobs against plain-Python reference computations."""

import os

import numpy as np
import pytest
from conftest import data_dir

from threadlens.operators import graph
from threadlens.plans import jobs

BRAND = "1287744903"


def _posts(spark, tables="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(), tables, "silver_tweet.parquet"))


def test_components_match_union_find(spark):
    posts = _posts(spark, "odd")
    rows = posts.select("author_id", "in_reply_to_user_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        if a is None or b is None or a == b or BRAND in (a, b):
            continue
        a, b = int(a), int(b)
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {str(v): (str(min(ms)), len(ms)) for ms in members.values() for v in ms}
    got = {r["account_id"]: (r["component"], r["n_members"]) for r in jobs.reply_graph_components(spark, os.path.join(data_dir(), "odd")).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    posts = _posts(spark, "sf0.001")
    replies = {
        (r[0], r[1], r[2])
        for r in posts.select("id", "author_id", "in_reply_to_user_id").collect()
        if r[0] is not None and r[1] is not None and r[2] is not None and r[1] != r[2]
    }
    nodes = sorted({a for _, a, _ in replies} | {b for _, _, b in replies})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, a, b in replies:
        w[idx[a], idx[b]] += 1.0
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        sink = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (((r / np.where(out > 0, out, 1.0)) @ w) + sink / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row["account_id"]: row["rank"] for row in graph.author_reply_rank(posts).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_ranks_hold_when_links_of_one_account_are_dealt_over_parts(spark):
    links = [("hub", f"a{i}", 1.0 + i % 3) for i in range(40)] + [(f"a{i}", "hub", 1.0) for i in range(0, 40, 2)] + [("a1", "a2", 2.0)]
    edges = spark.createDataFrame(links, "src string, dst string, w double")
    whole, dealt = ({r["node"]: r["rank"] for r in graph.pagerank(edges, edges_per_part=size).collect()} for size in (1000, 3))
    out = {}
    for src, _, w in links:
        out[src] = out.get(src, 0.0) + w
    rank = dict.fromkeys({v for src, dst, _ in links for v in (src, dst)}, 1 / 41)
    for _ in range(300):
        base = (0.15 + 0.85 * sum(r for v, r in rank.items() if v not in out)) / 41
        moved = dict.fromkeys(rank, base)
        for src, dst, w in links:
            moved[dst] += 0.85 * rank[src] * w / out[src]
        rank = moved
    assert whole == pytest.approx(rank, abs=1e-9) and dealt == pytest.approx(rank, abs=1e-9)


def test_long_chains_converge_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df, cut=graph.cut_lineage: rounds.append(1) or cut(df))
    chain = [1, *range(10_000, 1, -1)]  # the order in which labels travel slowest
    pairs = [*zip(chain, chain[1:]), (20_002, 20_001), (30_000, 30_000)]
    got = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(chain, 1), 20_001: 20_001, 20_002: 20_001, 30_000: 30_000}
    assert len(rounds) < 40
