"""Exact similarity join of embeddings: a metric range join on cells around pivots.

Vectors are compared at length 1, where a cosine is a distance: two vectors are linked when
they are at most ``reach`` apart.

1. Equal vectors of one label become one class, which counts as often as it occurs.
2. A bounded sample gives each large label some pivots, those in dense places first.  A
   class lives in the cell of its nearest pivot: in the ball of half the reach around it, or else in
   the rest.  Any two classes in one ball are linked (triangle inequality), so a
   crowd of near copies is never compared with itself.
3. A class also visits every earlier cell that could hold a partner: a ball within one and a half
   times the reach, and the rest of another pivot unless the boundary between the two pivots is beyond
   the reach.  So any two linked classes meet in exactly one cell.
4. Cells are joined independently, in pairs of blocks of bounded size.  A group
   returns how many partners each class has, and one link for each class rather than all pairs.
5. Links are followed to connected components.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.graph import connected_components
from threadlens.session import cut_lineage

SAMPLE = 2048  # vectors that pivots are chosen from
CELL = 2000  # a label gets about one pivot for so many classes,
PIVOTS = 256  # and so many at most
BLOCK = 2000  # classes on each side of a comparison
SLACK = 1e-6  # on distances, far above their rounding errors


def unit(vectors: list) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    rows = np.array(vectors, float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny entries would leave the range
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def choose_pivots(sample: np.ndarray, most: int, reach: float) -> np.ndarray:
    """At most ``most`` vectors of a sample, those with many others around them first, all more than twice the reach apart."""
    apart = distances(sample, sample)
    chosen: list[int] = []
    for i in np.argsort(-(apart <= reach / 2).sum(axis=1), kind="stable"):
        if len(chosen) == most:
            break
        if not chosen or apart[i, chosen].min() > 2 * reach:
            chosen.append(int(i))
    return sample[chosen]


def cells_of(points: np.ndarray, pivots: np.ndarray, reach: float) -> Iterator[tuple[int, list[int]]]:
    """For every point the cell it lives in and those it visits; pivot p has the cells 2p (ball) and 2p + 1 (rest)."""
    away, between = distances(points, pivots), distances(pivots, pivots)
    nearest = away.argmin(axis=1)
    least = away[np.arange(len(points)), nearest]
    home = 2 * nearest + (least > reach / 2 - SLACK)
    to_balls = away <= 1.5 * reach + SLACK
    # Half of (a^2 - b^2) / between is how far a point lies behind the plane in the middle of two pivots.
    to_rests = away**2 - least[:, None] ** 2 <= 2 * (reach + SLACK) * between[nearest] + SLACK
    visits = np.stack([to_balls, to_rests], axis=2).reshape(len(points), -1)
    visits &= np.arange(2 * len(pivots)) < home[:, None]
    for own, row in zip(home.tolist(), visits, strict=True):
        yield own, np.flatnonzero(row).tolist()


def _pivots(classes: DataFrame, reach: float) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of each (label, length) that has enough classes."""
    n = classes.count()
    by_space: dict[tuple, list] = {}
    for row in classes.orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE).select("label", "length", "vector").collect():
        by_space.setdefault((row["label"], row["length"]), []).append(row["vector"])
    share = n / max(1, min(n, SAMPLE)) / CELL
    return {space: choose_pivots(unit(found), min(PIVOTS, int(len(found) * share)), reach) for space, found in by_space.items() if len(found) * share >= 2}


def _spots(classes: DataFrame, pivots: dict, reach: float) -> DataFrame:
    """Where each class lives and visits: class_id, label, length, cell, lives."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = list(zip(batch["label"].to_pylist(), batch["length"].to_pylist(), strict=True))
            found = []
            for space in set(spaces):
                at = [i for i, s in enumerate(spaces) if s == space]
                if space not in pivots:
                    found += [(i, 1, True) for i in at]
                    continue
                points = unit(batch["vector"].take(pa.array(at)).to_pylist())
                for i, (home, visits) in zip(at, cells_of(points, pivots[space], reach), strict=True):
                    found += [(i, home, True), *((i, cell, False) for cell in visits)]
            at, cell, lives = zip(*found, strict=True) if found else ((), (), ())
            rows = batch.select(["class_id", "label", "length"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell, pa.int32()), pa.array(lives, pa.bool_())], [*rows.schema.names, "cell", "lives"])

    return classes.select("class_id", "label", "length", "vector").mapInArrow(work, "class_id long, label long, length int, cell int, lives boolean")


def _numbers(n: Column) -> Column:
    """The array 0, 1, ... n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _meetings(spots: DataFrame) -> DataFrame:
    """The comparisons of each class: class_id, label, length, cell, low, high, side.

    Inhabitants and visitors of a cell are dealt to blocks.  Each block of
    inhabitants meets itself (side 0), the others and all blocks of visitors (sides 1 and 2);
    in a ball it meets visitors only.
    """
    place = ["label", "length", "cell"]
    blocks = lambda who: F.ceil(F.count_if(who) / BLOCK).cast("int")
    sizes = spots.groupBy(*place).agg(F.count(F.lit(1)).alias("size"), blocks(F.col("lives")).alias("homes"), blocks(~F.col("lives")).alias("guests"))
    met = spots.join(sizes.where("size > 1 and homes > 0"), place)
    own = F.pmod(F.xxhash64("class_id"), F.when(F.col("lives"), F.col("homes")).otherwise(F.col("guests"))).cast("int")
    met = met.withColumn("own", own)
    own, is_ball = F.col("own"), F.col("cell") % 2 == 0
    meeting = lambda low, high, side: F.struct(low.alias("low"), high.alias("high"), side.cast("int").alias("side"))
    with_homes = F.transform(
        _numbers(F.when(is_ball, 0).otherwise(F.col("homes"))),
        lambda o: meeting(F.least(own, o), F.greatest(own, o), F.when(own == o, 0).when(own < o, 1).otherwise(2)),
    )
    with_guests = F.transform(_numbers(F.col("guests")), lambda g: meeting(own, F.col("homes") + g, F.lit(1)))
    as_guest = F.transform(_numbers(F.col("homes")), lambda h: meeting(h, F.col("homes") + own, F.lit(2)))
    each = F.when(F.col("lives"), F.concat(with_homes, with_guests)).otherwise(as_guest)
    return met.select("class_id", *place, F.inline(each))


def hang_together(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of a table of links that hang together, one group after another."""
    left = linked.any(axis=1)
    while left.any():
        rows, columns = np.zeros(linked.shape[0], bool), np.zeros(linked.shape[1], bool)
        new = rows.copy()
        new[left.argmax()] = True
        while new.any():
            rows |= new
            more = linked[new].any(axis=0) & ~columns
            columns |= more
            new = linked[:, more].any(axis=1) & ~rows
        left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _compare(least: float):
    def work(group: pa.Table) -> pa.Table:
        group = group.sort_by([("side", "ascending"), ("class_id", "ascending")])
        ids, n, side = (group[c].to_numpy() for c in ("class_id", "n", "side"))
        points = unit(group["vector"].to_pylist())
        first = side < 2
        a, b = (first, first) if side[0] == 0 else (first, ~first)
        linked = points[a] @ points[b].T >= least
        partners = np.zeros(len(ids), np.int64)
        partners[a] += (linked @ n[b].astype(float)).astype(np.int64)
        if side[0] == 0:
            partners -= np.where(linked.diagonal(), n, 0)
        else:
            partners[b] += (n[a].astype(float) @ linked).astype(np.int64)
        root = ids.copy()
        at_a, at_b = np.flatnonzero(a), np.flatnonzero(b)
        for rows, columns in hang_together(linked):
            members = np.concatenate([at_a[rows], at_b[columns]])
            root[members] = ids[members].min()
        found = partners > 0
        return pa.table({"class_id": ids[found], "partners": partners[found], "root": root[found]})

    return work


def _in_balls(spots: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of each ball, all of which are linked: class_id, partners, root."""
    place = ["label", "length", "cell"]
    inside = spots.where("lives and cell % 2 = 0").join(classes.select("class_id", "n"), "class_id")
    balls = inside.groupBy(*place).agg(F.sum("n").alias("all"), F.min("class_id").alias("root"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    return inside.join(balls, place).select("class_id", (F.col("all") - F.col("n")).alias("partners"), "root")


def link_groups(vectors: DataFrame, column: str = "embedding", least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, and follow the links.

    ``vectors`` has vec_id, label and the vector; other columns are ignored.
    Returns one row per vector: vec_id, n_links (other rows linked directly), component_id (smallest id
    reachable, its own included) and kept (its id is that one).  Vectors of different lengths aren't compared.
    A vector that is NULL, empty or zero, or has entries that are NULL or not finite, links with nothing; so does one
    without a label.  Rows without an id link with nothing, get no component and are kept.
    Rows that repeat an id are vectors of their own.
    """
    if not 0.5 < least <= 1:
        raise ValueError("least must be above 0.5 and at most 1")
    reach = math.sqrt(2 - 2 * least)
    entries = F.col("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col(column).alias("vector"))
    usable = F.forall(entries, lambda x: F.abs(x) < F.lit(float("inf"))) & F.exists(entries, lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable, F.lit(False))
    # Two 64-bit hashes name a vector and its label.
    key = F.when(usable, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")))
    rows = rows.withColumn("key", key)
    classes = rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first(F.size("vector")).alias("length"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first")
    )
    classes = cut_lineage(classes.withColumn("class_id", F.monotonically_increasing_id()))  # the checkpoint fixes the numbers
    spots = cut_lineage(_spots(classes, _pivots(classes, reach), reach))
    compared = _meetings(spots).join(classes.select("class_id", "n", "vector"), "class_id")
    links = compared.groupBy("label", "length", "cell", "low", "high").applyInArrow(_compare(least), "class_id long, partners long, root long")
    links = cut_lineage(links.unionByName(_in_balls(spots, classes)))

    components = connected_components(links.select(F.col("class_id").alias("u"), F.col("root").alias("v")))
    partners = links.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    members = classes.select("key", "class_id", "n", "first").join(components.withColumnRenamed("node", "class_id"), "class_id", "left").join(partners, "class_id", "left")
    members = cut_lineage(members.withColumn("component", F.coalesce("component", "class_id")))
    firsts = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(firsts, "component").select("key", (F.coalesce("partners", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(members, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
