"""Reply-network analytics: communities, circles, influence ranks and depths of reply chains.

Most are iterative DataFrame jobs: each round is a join of the edge list
with the current per-node values and an aggregation.  Every round's result
is written as a reliable checkpoint, which keeps the plan of the next round
small (a round reads the previous one twice, so uncut plans would double
per round) and means a lost executor costs at most one round.  Nothing is
collected but a couple of convergence numbers per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.archive import latest_copy
from threadlens.session import cut_lineage


def reply_edges(posts: DataFrame, exclude: str | None = None) -> DataFrame:
    """Undirected reply edges (u, v) as BIGINT ids, both directions, distinct.

    An edge joins a post's author and the account it replies to, when both
    are set and differ; ``exclude`` drops an account (a hub such as the brand).
    """
    a, b = F.col("author_id"), F.col("in_reply_to_user_id")
    cond = a.isNotNull() & b.isNotNull() & (a != b)
    if exclude is not None:
        cond = cond & (a != F.lit(exclude)) & (b != F.lit(exclude))
    pairs = posts.where(cond).select(a.try_cast("long").alias("u"), b.try_cast("long").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` holds (u, v) in one or both directions.  Every edge becomes a
    link from its larger node to its smaller one.  A round moves links down
    twice: first the lower end of each link is replaced by the smallest node
    that this end links to, then all nodes that one node links to are linked to the
    smallest of them.  Links never join other components, and chains get
    shorter by a factor each round whatever the order of their ids, until each node
    links to the smallest of its component alone.  Returns (node, component).
    """
    high, low = F.greatest("u", "v"), F.least("u", "v")
    links = cut_lineage(edges.select(high.alias("node"), low.alias("to")).where("node is not null and to is not null").distinct())
    nodes = links
    links = links.where("node != to")
    before = None
    for _ in range(max_rounds):
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        smallest = links.groupBy(F.col("node").alias("to")).agg(F.min("to").alias("below"))
        links = links.join(smallest, "to", "left").select("node", F.coalesce("below", "to").alias("to")).distinct()
        smallest = links.groupBy("node").agg(F.min("to").alias("below"))
        others = links.join(smallest, "node").where("to != below").select(F.col("to").alias("node"), F.col("below").alias("to"))
        links = cut_lineage(others.unionByName(smallest.select("node", F.col("below").alias("to"))).distinct())
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    tops = nodes.select(F.col("to").alias("node")).distinct().join(links, "node", "left_anti")
    return links.select("node", F.col("to").alias("component")).unionByName(tops.select("node", F.col("node").alias("component")))


def reply_graph_components(posts: DataFrame, brand: str) -> DataFrame:
    """Communities of accounts linked by replies to each other, the brand hub left out."""
    comps = connected_components(reply_edges(posts, exclude=brand))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    out = comps.join(sizes, "component")
    return out.select(
        F.col("node").cast("string").alias("account_id"), F.col("component").cast("string").alias("component"), "n_members"
    )


def reply_triangles(posts: DataFrame) -> DataFrame:
    """Per account: accounts it exchanges replies with, triangles among them, and the share of possible ones.

    Each link points from the account with fewer links to the one with more (ties by
    id), so no account points to more than the square root of twice the number of links.  A
    triangle is a link whose two ends point to a common third; a hub's
    neighbours are never paired with each other.
    """
    a, b = F.col("author_id"), F.col("in_reply_to_user_id")
    links = posts.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    ends = links.select(F.explode(F.array("a", "b")).alias("account_id"))
    degrees = cut_lineage(ends.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_linked")))
    ranked = lambda name: degrees.select(F.col("account_id").alias(name), F.struct("n_linked", "account_id").alias(f"rank_{name}"))
    directed = links.join(ranked("a"), "a").join(ranked("b"), "b").select(
        F.least("rank_a", "rank_b")["account_id"].alias("low"), F.greatest("rank_a", "rank_b")["account_id"].alias("high")
    )
    directed = cut_lineage(directed)
    above = directed.groupBy("low").agg(F.collect_list("high").alias("above"))
    pairs = directed.join(above, "low").join(above.select(F.col("low").alias("high"), F.col("above").alias("above_high")), "high")
    thirds = pairs.select("low", "high", F.explode(F.array_intersect("above", "above_high")).alias("third"))
    corners = thirds.select(F.explode(F.array("low", "high", "third")).alias("account_id")).groupBy("account_id").agg(F.count(F.lit(1)).alias("n_triangles"))
    found, n = F.coalesce("n_triangles", F.lit(0)), F.col("n_linked")
    return degrees.join(corners, "account_id", "left").select(
        "account_id", "n_linked", found.cast("long").alias("n_triangles"), F.when(n > 1, found / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering")
    )


def reply_depths(links: DataFrame) -> DataFrame:
    """Depth of every post in ``links`` (id, in_reply_to_status_id): the replies above it.

    A link to nothing, or to a post that is not older, does not count.  Each
    round doubles how far a post looks up, so a chain of n replies takes
    log2(n) rounds.  Returns (id, depth) of the posts that have a link that counts.
    """
    up = F.col("in_reply_to_status_id")
    steps = cut_lineage(links.where(up < F.col("id")).select("id", up.alias("up"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done")))
    while not steps.where(~F.col("done")).isEmpty():
        above = steps.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        moved = steps.where(~F.col("done")).join(above, "up", "left").select(
            "id",
            F.coalesce("_up", "up").alias("up"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_done", F.lit(True)).alias("done"),
        )
        steps = cut_lineage(steps.where("done").unionByName(moved))
    return steps.select("id", "depth")


def conversation_depth(archive: DataFrame, links: DataFrame) -> DataFrame:
    """Per conversation: its posts, the longest chain of replies above one, and the first such post.

    Each archived post counts once, in the conversation of its latest copy.
    """
    posts = latest_copy(archive.select("id", "conversation_id", "archived_at")).where(F.col("conversation_id").isNotNull())
    depth = F.coalesce("depth", F.lit(0)).cast("long")
    deepest = F.min(F.struct((-depth).alias("d"), "id"))
    per_thread = posts.join(reply_depths(links), "id", "left").groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n_posts"), deepest.alias("_p"))
    return per_thread.select("conversation_id", "n_posts", (-F.col("_p.d")).alias("max_depth"), F.col("_p.id").alias("deepest_post_id"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    partitions: int | None = None,
    edges_per_part: int = 200_000,
) -> DataFrame:
    """Weighted PageRank over (src, dst, w); rank mass of sink nodes is spread evenly.

    ``r(v) = (1-d)/n + d * (sum_{u->v} r(u) w(u,v) / W(u) + S/n)`` where S is
    the rank held by nodes without out-edges.  Iterates until the L1 change
    is below ``tol``.  Returns (node, rank) with ranks summing to 1.

    Nodes are numbered, so that rounds only move numbers.  The normalised
    edges are partitioned once by (source, part): an account that
    replies to millions of others has its edges dealt over several parts, all
    others have one.  Each round sends a rank to every part of its node's
    edges, so the edge list is never shuffled again; the only other exchange
    is the sum per target, which also carries the nodes over to the next
    round.  One action per round brings back two numbers: the change and S.
    """
    edges = cut_lineage(edges)
    out = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("total"), F.ceil(F.count(F.lit(1)) / edges_per_part).alias("parts"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct().join(out, "node", "left")
    # The numbers hold as long as the rows stay where they are, so they are written at once.
    nodes = cut_lineage(nodes.select("node", F.monotonically_increasing_id().alias("id"), "total", F.coalesce("parts", F.lit(0)).alias("parts")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    spread_over = partitions or max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // edges_per_part))
    part = F.pmod(F.xxhash64("target"), F.col("parts"))
    links = (
        edges.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("source"), "total", "parts"), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("target")), "dst")
        .select("source", part.alias("part"), "target", (F.col("w") / F.col("total")).alias("p"))
        .repartition(spread_over, "source", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranks = nodes.select("id", "parts", F.lit(1.0 / n).alias("rank"))
    sink = nodes.where("parts = 0").count() / n
    for _ in range(max_iter):
        sources = ranks.where("parts > 0").select(F.col("id").alias("source"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "rank")
        # One rank per key and partition: small enough to be looked up without sorting the edges.
        sent = links.join(sources.repartition(spread_over, "source", "part").hint("shuffle_hash"), ["source", "part"])
        received = sent.select(F.col("target").alias("id"), (F.col("rank") * F.col("p")).alias("c"), F.lit(None).cast("long").alias("parts"), F.lit(None).cast("double").alias("old"))
        kept = ranks.select("id", F.lit(0.0).alias("c"), "parts", F.col("rank").alias("old"))
        summed = received.unionByName(kept).groupBy("id").agg(F.sum("c").alias("c"), F.max("parts").alias("parts"), F.max("old").alias("old"))
        base = (1.0 - damping) / n + damping * sink / n
        new = cut_lineage(summed.select("id", "parts", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"), "old"))
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("parts") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("sink"),
        ).first()
        ranks = new.drop("old")
        sink = stats["sink"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iter} rounds")
    links.unpersist()
    return nodes.select("node", "id").join(ranks, "id").select("node", "rank")


def author_reply_rank(posts: DataFrame) -> DataFrame:
    """Influence of accounts in the reply network (PageRank, damping 0.85).

    One unit of weight per distinct reply post on the edge author -> replied
    account (copies count once), the brand included.
    """
    a, b = F.col("author_id"), F.col("in_reply_to_user_id")
    replies = posts.where(F.col("id").isNotNull() & a.isNotNull() & b.isNotNull() & (a != b)).select("id", "author_id", "in_reply_to_user_id").distinct()
    edges = replies.groupBy(a.alias("src"), b.alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    ranks = pagerank(edges)
    return ranks.select(F.col("node").alias("account_id"), "rank")
