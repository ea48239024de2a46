"""Audiences, sessions, phrases and change points on made-up posts, beyond what reference SQL covers."""

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

from pyspark.sql import functions as F

from threadlens.operators import activity, graph, phrases


def cheapest(counts, shortest=7):
    """All ways to cut a series into periods, tried one by one."""
    n = len(counts)
    fine = 2 * median(abs(a - b) for a, b in zip(counts, counts[1:])) * math.log(n)
    ways = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(ends, ends[1:])]
            if min(map(len, parts)) >= shortest:
                ways.append((round(sum(abs(x - median(p)) for p in parts for x in p) + fine * k, 6), k, ends[:-1]))
    return min(ways)[2]


def test_periods_are_the_cheapest_of_all():
    rng = random.Random(1)
    for n in (14, 20, 27, 33):
        for _ in range(6):
            shift = rng.randint(7, n - 7)
            counts = [rng.randint(0, 9) + (rng.choice([0, 12]) if i < shift else 8) for i in range(n)]
            assert activity.periods(counts) == cheapest(counts)
    assert activity.periods([5] * 40) == [0] and activity.periods([1, 90] * 6) == [0] and activity.periods([]) == []


def test_a_shift_is_found_and_a_single_busy_day_is_not(spark):
    rng = random.Random(2)
    start, rows = dt.date(2024, 5, 1), []
    for day in range(40):
        n = (40 if day < 21 else 90) + rng.randint(-5, 5) + (300 if day == 8 else 0)
        date = start + dt.timedelta(days=day)
        rows += [(f"{day}-{i}", f"{date}T10:00:00Z", date + dt.timedelta(days=1)) for i in range(n)]
    posts = spark.createDataFrame(rows, "id string, created_at string, process_date date")
    posts = posts.unionByName(posts.limit(1).withColumn("process_date", F.lit(start)))
    found = activity.volume_change_points(posts.unionByName(posts)).collect()
    assert [(r["start_date"] - start).days for r in found] == [0, 21] and sum(r["n_days"] for r in found) == 40
    assert activity.volume_change_points(posts.limit(0)).count() == 0


def test_overlap_of_large_audiences_stays_within_its_error(spark):
    # People 0 to 59,999 reply to account 1 and 30,000 to 79,999 to account 2; nobody replies to account 3.
    people = spark.range(80_000).select(F.col("id").cast("string").alias("author_id"))
    one, two = (people.where(w).withColumn("in_reply_to_user_id", F.lit(to)) for w, to in (("int(author_id) < 60000", "1"), ("int(author_id) >= 30000", "2")))
    tracked = spark.createDataFrame([(1,), (2,), (3,)], "account_id long")
    rows = {tuple(r[:2]): r[2:] for r in activity.audience_overlap(one.union(two).union(one), tracked).collect()}
    assert all(abs(got - exact) < 0.05 * 80_000 for got, exact in zip(rows[1, 2], (60_000, 50_000, 30_000, 80_000)))
    assert rows[1, 3][1:3] == (0, 0) and rows[1, 3][0] == rows[1, 3][3]


def test_a_session_ends_after_more_than_the_gap(spark):
    times = ["01T00:59:00", "01T06:59:00", "01T12:59:01", "01T13:00:00", "03T00:00:00"]
    rows = [("c", str(i), f"a{i % 2}", f"2024-05-{t}Z") for i, t in enumerate(times)] + [("c", "0", "b", "junk"), ("c", "9", "b", None), (None, "8", "b", "2024-05-01T00:00:00Z")]
    found = activity.conversation_sessions(spark.createDataFrame(rows, "conversation_id string, id string, author_id string, created_at string"))
    assert sorted((str(r["session_start"])[8:], str(r["session_end"])[8:], r["n_posts"], r["n_authors"]) for r in found.collect()) == [
        ("01 00:59:00", "01 06:59:00", 2, 3), ("01 12:59:01", "01 13:00:00", 2, 2), ("03 00:00:00", "03 00:00:00", 1, 1)
    ]


def test_a_phrase_counts_once_a_post_and_only_as_whole_words(spark):
    rows = [(1, 7, "Late parcel! late PARCEL, late parcels"), (2, 7, "a late-parcel"), (3, None, "plate parcel"), (4, None, "my late parcel came")]
    archive = spark.createDataFrame(rows, "id long, author_id long, text string").withColumn("archived_at", F.lit("2024-05-01").cast("timestamp_ntz"))
    listed = spark.createDataFrame([("late parcel",), ("parcel",), ("my late parcel came",), ("never said",)], "phrase string")
    got = {r["phrase"]: (r["n_posts"], r["n_authors"]) for r in phrases.phrase_mentions(archive, listed).collect()}
    assert got == {"late parcel": (3, 1), "parcel": (4, 1), "my late parcel came": (1, 0), "never said": (0, 0)}


def test_triangles_around_a_hub(spark):
    pairs = [("hub", str(i)) for i in range(300)] + [("1", "2"), ("2", "1"), ("2", "3"), ("3", "1"), ("4", "4"), ("5", None)]
    found = {r["account_id"]: r for r in graph.reply_triangles(spark.createDataFrame(pairs, "author_id string, in_reply_to_user_id string")).collect()}
    assert {a: r["n_triangles"] for a, r in found.items() if r["n_triangles"]} == {"hub": 3, "1": 3, "2": 3, "3": 3}
    assert found["1"]["clustering"] == 1 and found["5"]["clustering"] == 0 and abs(found["hub"]["clustering"] - 3 / (300 * 299 / 2)) < 1e-12
