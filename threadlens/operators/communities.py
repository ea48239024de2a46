"""Communities of a weighted graph by modularity: nodes move to the community that gains most, then communities become nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.session import new_run_dir

MAX_ROUNDS = 8  # of moves at one level
MIN_MOVED = 0.01  # a level ends when fewer nodes move


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.

    Unlike a checkpoint it starts with its real size: estimates that multiply with every
    join of every round would soon slow the planner down.
    """
    path = new_run_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _may_move(turn: int) -> Column:
    """Another half of the nodes each turn: neighbours that all moved at once would only swap places."""
    return F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2


def _moved(nodes: DataFrame, edges: DataFrame, turn: int, total: float) -> DataFrame:
    """(node, degree, community) after half of the nodes went where the modularity gains most.

    Joining a community gains the weight of the links to it, less what its size
    alone would bring.
    """
    label = nodes.select(F.col("node").alias("v"), F.col("community").alias("to"))
    offers = edges.join(label, "v").groupBy(F.col("u").alias("node"), "to").agg(F.sum("w").alias("w"))
    stay = nodes.select("node", F.col("community").alias("to"), F.lit(0.0).alias("w"))
    offers = offers.unionByName(stay).groupBy("node", "to").agg(F.sum("w").alias("w"))
    sizes = nodes.groupBy(F.col("community").alias("to")).agg(F.sum("degree").alias("size"))
    offers = offers.join(sizes, "to").join(nodes, "node")
    own = F.col("to") == F.col("community")
    others = F.col("size") - F.when(own, F.col("degree")).otherwise(0.0)
    gain = F.round(F.col("w") - F.col("degree") * others / total, 9)
    best = offers.groupBy("node", "degree", "community").agg(F.max(F.struct(gain.alias("gain"), own.alias("own"), (-F.col("to")).alias("to"))).alias("best"))
    return best.select("node", "degree", F.when(_may_move(turn), -F.col("best.to")).otherwise(F.col("community")).alias("community"))


def _level(edges: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """Communities of one level, from each node alone."""
    nodes = _written(nodes.withColumn("community", F.col("node")))
    count, quiet = nodes.count(), 0
    for turn in range(MAX_ROUNDS):
        moved = _written(_moved(nodes, edges, turn, total))
        changed = moved.join(nodes.select("node", F.col("community").alias("before")), "node").where("community != before").count()
        nodes = moved
        # Both halves have to be quiet.
        quiet = quiet + 1 if changed <= MIN_MOVED * count else 0
        if quiet == 2:
            break
    return nodes


def find_communities(links: DataFrame, max_levels: int = 10) -> tuple[DataFrame, float]:
    """Divide the nodes of (a, b, w), one row per link of two nodes, into communities of high modularity.

    Returns (node, community), the community being its smallest node, and the modularity.  Only nodes that chains of
    links join ever share a community.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"), F.col("w").cast("double").alias("w"))
    edges = _written(both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v"), "w")))
    total = edges.agg(F.sum("w")).first()[0]
    if not total:
        return links.select(F.col("a").alias("node"), F.col("a").alias("community")), 0.0
    nodes = edges.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("degree"))
    members = _written(nodes.select("node", F.col("node").alias("community")))
    best = -1.0
    for _ in range(max_levels):
        found = _level(edges.where("u != v"), nodes, total)
        label = found.select("node", "community")
        # Communities are the nodes of the next level; links inside one become a link to itself.
        inner = edges.join(label.select(F.col("node").alias("u"), F.col("community").alias("cu")), "u").join(label.select(F.col("node").alias("v"), F.col("community").alias("cv")), "v")
        edges = _written(inner.groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")))
        nodes = _written(edges.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("degree")))
        within = edges.agg(F.sum(F.when(F.col("u") == F.col("v"), F.col("w")))).first()[0] or 0.0
        quality = within / total - nodes.agg(F.sum((F.col("degree") / total) ** 2)).first()[0]
        if quality <= best + 1e-6:
            break
        best = quality
        members = _written(members.join(label.select(F.col("node").alias("community"), F.col("community").alias("next")), "community").select("node", F.col("next").alias("community")))
    firsts = members.groupBy("community").agg(F.min("node").alias("first"))
    return members.join(firsts, "community").select("node", F.col("first").alias("community")), best


def reply_communities(posts: DataFrame, brand: str) -> DataFrame:
    """Circles of accounts that mostly reply to each other, the brand left out, and how clearly they part (modularity)."""
    a, b = F.col("author_id"), F.col("in_reply_to_user_id")
    replies = posts.where((a != b) & (a != F.lit(brand)) & (b != F.lit(brand)) & F.col("id").isNotNull())
    numbers = replies.select("id", a.try_cast("long").alias("x"), b.try_cast("long").alias("y")).where("x is not null and y is not null")
    links = numbers.select("id", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    members, quality = find_communities(links)
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(sizes, "community").select(
        F.col("node").cast("string").alias("account_id"), F.col("community").cast("string").alias("community"), "n_members", F.lit(quality).alias("modularity")
    )
