"""Approximate and sampled summaries stay within their stated bounds."""

import math
import os

from conftest import data_dir
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date
from threadlens.operators import sketches

BRAND = "1287744903"


def _posts(spark, tables):
    return spark.read.parquet(os.path.join(data_dir(), tables, "silver_tweet.parquet"))


def _check(approx, exact):
    for day, e in exact.items():
        a = approx[day]
        if e <= 100:
            assert a == e
        else:
            assert abs(a - e) <= 0.05 * e


def test_approx_distinct_counts(spark):
    for tables in ("odd", "sf0.1"):
        posts = _posts(spark, tables)
        day = created_date("created_at").alias("created_date")
        exact_conv = {r[0]: r[1] for r in posts.groupBy(day).agg(F.count_distinct("conversation_id")).collect()}
        approx_conv = {r[0]: r[1] for r in sketches.daily_conversations_approx(posts).collect()}
        _check(approx_conv, exact_conv)
        authors = posts.where(F.col("author_id") != BRAND)
        exact_auth = {r[0]: r[1] for r in posts.groupBy(day).agg(F.count_distinct(F.when(F.col("author_id") != BRAND, F.col("author_id")))).collect()}
        approx_auth = {r[0]: r[1] for r in sketches.daily_unique_authors_approx(posts, BRAND).collect()}
        _check(approx_auth, exact_auth)
        assert authors.count() > 0


def test_heavy_authors_bounds(spark):
    posts = _posts(spark, "odd")
    counts = {r[0]: r[1] for r in posts.where("author_id IS NOT NULL").groupBy("author_id").count().collect()}
    n = sum(counts.values())
    e = 0.001 * n
    top = sketches.heavy_authors(posts).collect()
    assert len(top) <= 20
    f20 = sorted(counts.values(), reverse=True)[19]
    listed = {r["author_id"] for r in top}
    for r in top:
        assert counts[r["author_id"]] <= r["n_rows_est"] <= counts[r["author_id"]] + e
        assert counts[r["author_id"]] >= f20 - e
    assert all(a in listed for a, f in counts.items() if f > f20 + e)
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_sample_is_reproducible_and_sized(spark):
    posts = _posts(spark, "sf0.1")
    a = sketches.sample_posts(posts, 0.01, seed=11)
    b = sketches.sample_posts(posts, 0.01, seed=11)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    pop = posts.where("id IS NOT NULL").select("id", created_date("created_at").alias("d")).where("d IS NOT NULL").groupBy("id").agg(F.min("d").alias("d"))
    per_day = {r[0]: r[1] for r in pop.groupBy("d").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("created_date").count().collect()}
    for day, n in per_day.items():
        k = got.get(day, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
