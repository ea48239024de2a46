"""Who is active when: rolling audiences, bursts of conversation, shared audiences, shifts in volume."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, iso_instant

SPANS = (7, 28)
SKETCH_SIZE = 14  # a sketch keeps 2**14 hashes: exact up to there, then about 1% off
SHORTEST_PERIOD = 7


def rolling_active_authors(posts: DataFrame, brand: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per day with posts: distinct authors, and distinct authors replying to ``brand``, over the days up to it.

    An author who was active on a day counts for the ``span`` days from then
    on, or until the next active day, which takes over.  So each active day adds 1
    where its stretch begins and takes it back where it ends, and running sums of these steps
    are the distinct counts.  Only active days are shuffled, not one row for each day of a window.
    """
    author = F.col("author_id")
    replied = F.coalesce(F.col("in_reply_to_user_id") == F.lit(brand), F.lit(False))
    rows = posts.where(author.isNotNull() & (author != F.lit(brand))).select("author_id", created_date("created_at").alias("day"), replied.alias("replied"))
    days = rows.where("day is not null").groupBy("author_id", "day").agg(F.max("replied").alias("replied"))
    kinds = F.when(F.col("replied"), F.array(F.lit("authors"), F.lit("repliers"))).otherwise(F.array(F.lit("authors")))
    active = days.select("author_id", "day", F.explode(kinds).alias("kind"))
    following = F.lead("day").over(Window.partitionBy("kind", "author_id").orderBy("day"))
    names = [(f"n_{kind}_{span}d", kind, span) for kind in ("authors", "repliers") for span in spans]
    step = lambda day, name, by: F.struct(day.alias("day"), F.lit(name).alias("name"), F.lit(by).alias("by"))
    steps = [
        F.when(F.col("kind") == kind, F.array(step(F.col("day"), name, 1), step(F.least(F.date_add("day", span), F.col("next")), name, -1)))
        for name, kind, span in names
    ]
    steps = active.withColumn("next", following).select(F.explode(F.flatten(F.array_compact(F.array(*steps)))).alias("s"))
    # From here on one row per day.
    daily = steps.groupBy("s.day").agg(
        *[F.sum(F.when(F.col("s.name") == name, F.col("s.by"))).alias(name) for name, _, _ in names],
        F.max(F.col("s.by") > 0).alias("has_posts"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(F.col("day").alias("created_date"), "has_posts", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name, _, _ in names])
    return totals.where("has_posts").drop("has_posts")


def conversation_sessions(posts: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Bursts of activity in each conversation: a post more than ``gap_hours`` after the one before starts a new one.

    A post is a pair of conversation and id, at its earliest readable time.
    Posts are put in order within an hour of a conversation.  What crosses hours
    (the last post before, the start of the session) comes from one row per hour, so a
    viral conversation is spread over as many tasks as it has hours.
    """
    known = posts.where("conversation_id is not null and id is not null").select("conversation_id", "id", "author_id", iso_instant("created_at").alias("t"))
    once = known.groupBy("conversation_id", "id").agg(F.min("t").alias("t"), F.collect_set("author_id").alias("authors")).where("t is not null")
    once = once.withColumn("hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("t")))
    gap = F.expr(f"INTERVAL {gap_hours} HOURS")

    here = ["conversation_id", "hour"]
    by_time = Window.partitionBy("conversation_id").orderBy("hour")
    hours = once.groupBy(*here).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    # Posts of one hour are never further apart than the gap, so only an hour's first post can start a session.
    before = F.lag("last").over(by_time)
    start = F.when(before.isNull() | (F.col("first") > before + gap), F.col("first"))
    hours = hours.withColumn("start", start).withColumn("session_start", F.last("start", ignorenulls=True).over(by_time))
    placed = once.join(hours.select(*here, "session_start"), here)
    per_author = placed.select("conversation_id", "session_start", "t", F.posexplode_outer("authors").alias("n", "author_id"))
    per_author = per_author.groupBy("conversation_id", "session_start", "author_id").agg(
        F.max("t").alias("t"), F.count_if(F.coalesce("n", F.lit(0)) == 0).alias("n_posts")
    )
    return per_author.groupBy("conversation_id", "session_start").agg(
        F.max("t").alias("session_end"), F.sum("n_posts").alias("n_posts"), F.count("author_id").alias("n_authors")
    )


def audience_overlap(posts: DataFrame, tracked: DataFrame) -> DataFrame:
    """For every two tracked accounts, how many people replied to each, to both and to either.

    The people who reply to an account become one sketch of fixed size, so
    pairs are compared without touching posts again.  Up to 16,384 people the counts are exact.
    ``tracked`` (account_id) is a list kept by hand; its pairs are all wanted.
    """
    accounts = tracked.select("account_id").distinct()
    reply = posts.where("author_id is not null").select(F.col("in_reply_to_user_id").alias("replied"), "author_id")
    people = reply.where("author_id != replied").join(accounts.withColumn("replied", F.col("account_id").cast("string")), "replied")
    sketches = people.groupBy("account_id").agg(F.theta_sketch_agg("author_id", SKETCH_SIZE).alias("people"))
    sketches = accounts.join(sketches, "account_id", "left")
    a = sketches.select(F.col("account_id").alias("account_a"), F.col("people").alias("_a"))
    b = sketches.select(F.col("account_id").alias("account_b"), F.col("people").alias("_b"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    either = F.when(F.col("_a").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_a")).otherwise(F.theta_union("_a", "_b", SKETCH_SIZE))
    return a.join(b, F.col("account_a") < F.col("account_b")).select(
        "account_a",
        "account_b",
        size(F.col("_a")).alias("n_a"),
        size(F.col("_b")).alias("n_b"),
        size(F.theta_intersection("_a", "_b")).alias("n_both"),
        size(either).alias("n_either"),
    )


def _spreads(counts: list[int]) -> Iterator[float]:
    """Sum of distances from the median of the first 1, 2, 3 ... counts."""
    low: list[int] = []  # the smaller half, negated, so that its largest comes first
    high: list[int] = []
    below = above = 0
    for count in counts:
        moved = -heappushpop(low, -count)
        below, above = below + count - moved, above + moved
        heappush(high, moved)
        if len(high) > len(low):
            moved = heappop(high)
            below, above = below + moved, above - moved
            heappush(low, -moved)
        yield above - below - (low[0] if len(low) > len(high) else 0)


def periods(counts: list[int], shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where to cut a series of daily counts into periods of an even level; returns the first day of each.

    The cuts make the distances of all days from their period's median least,
    each further period costing 2 g ln(n), where g is the usual change from one day to the next.
    Costs within 1e-6 are equal: fewer periods win, then earlier cuts.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0] if n else []
    fine = 2 * float(np.median(np.abs(np.diff(counts)))) * math.log(n)
    # rest[i]: least cost of the days from i on, the number of periods, and where the first of them ends.
    rest: list[tuple[float, int, int] | None] = [None] * n + [(0.0, 0, n)]
    for i in range(n - shortest, -1, -1):
        for end, spread in enumerate(_spreads(counts[i:]), i + 1):
            if end < i + shortest or rest[end] is None:
                continue
            cost, more, _ = rest[end]
            cost += spread + (fine if end < n else 0.0)
            best = rest[i]
            if best is None or cost < best[0] - 1e-6 or (cost <= best[0] + 1e-6 and more + 1 < best[1]):
                rest[i] = (cost, more + 1, end)
    cuts, at = [], 0
    while at < n:
        cuts.append(at)
        at = rest[at][2]
    return cuts


def volume_change_points(posts: DataFrame) -> DataFrame:
    """Periods of a steady number of posts a day, with their median.

    The history runs from the first run date to the day before the last one.
    Spark counts the posts; the driver sees one number for each day.
    """
    spark = posts.sparkSession
    first, last = posts.agg(F.min("process_date"), F.date_sub(F.max("process_date"), 1)).first()
    daily = posts.select("id", created_date("created_at").alias("day")).where(F.col("day").between(F.lit(first), F.lit(last)))
    found = {row["day"]: row["n"] for row in daily.groupBy("day").agg(F.count_distinct("id").alias("n")).collect()}
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)] if first else []
    counts = [found.get(day, 0) for day in days]
    cuts = periods(counts)
    rows = [(days[a], days[b - 1], b - a, float(np.median(counts[a:b]))) for a, b in zip(cuts, [*cuts[1:], len(days)])]
    return spark.createDataFrame(rows, "start_date date, end_date date, n_days int, median_posts double")
