"""Physical plans and file layout: pruning, no nested-loop joins, file counts."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from threadlens.operators import engagement
from threadlens.plans import jobs
from threadlens.sources import lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(name="sf0.01"):
    return os.path.join(data_dir(), name)


def test_partition_pruned_read_touches_one_day(spark):
    df = jobs.partition_pruned_read(spark, _tables())
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(created_date" in plan
    files = df.select(F.input_file_name().alias("f")).distinct().collect()
    assert all("created_date=2024-05-20" in r["f"] for r in files)


def test_engagement_has_no_nested_loop_join_and_prunes_columns(spark):
    posts = spark.read.parquet(f"{_tables()}/silver_tweet.parquet")
    for df in (engagement.daily_engagement(posts, "1"), engagement.conversation_flag(posts, "1")):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "text:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_brand_filter_reaches_the_scan(spark):
    posts = spark.read.parquet(f"{_tables()}/silver_tweet.parquet")
    plan = _plan(engagement.brand_posts(posts, "1287744903"))
    assert "PushedFilters: [IsNotNull(author_id), EqualTo(author_id,1287744903)]" in plan


def test_file_counts(spark, scratch):
    posts = spark.read.parquet(f"{_tables()}/silver_tweet.parquet")
    lake.export_sized(posts, f"{scratch}/sized", 5)
    assert lake.data_files(spark.read.parquet(f"{scratch}/sized")).count() == 5
    single = jobs.single_file_export(spark, _tables())
    assert single.select(F.input_file_name()).distinct().count() == 1
    clustered = jobs.clustered_export(spark, _tables()).collect()
    assert all(1 <= r["n_files"] <= -(-r["n_rows"] // 1_000_000) for r in clustered)
    assert sum(r["n_rows"] for r in clustered) == posts.count()


def test_sized_export_shuffles_no_rows_into_its_files(spark, scratch, monkeypatch):
    posts = spark.read.parquet(f"{_tables()}/silver_tweet.parquet").repartition(3)
    plans = []
    monkeypatch.setattr(lake, "_writer", lambda df, fmt, writer=lake._writer: plans.append(_plan(df)) or writer(df, fmt))
    lake.export_sized(posts, f"{scratch}/sized", 4)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    back = spark.read.parquet(f"{scratch}/sized")
    sizes = [r["n_rows"] for r in lake.data_files(back).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 3
    assert back.schema == posts.schema and back.exceptAll(posts).isEmpty() and posts.exceptAll(back).isEmpty()


def test_sized_export_of_an_empty_table(spark, scratch):
    lake.export_sized(spark.createDataFrame([], "id string, n long"), f"{scratch}/none", 5)
    back = spark.read.parquet(f"{scratch}/none")
    assert back.columns == ["id", "n"] and back.isEmpty()


def test_sized_export_round_trip(spark):
    row = jobs.sized_export(spark, _tables()).first()
    assert (row["n_files"], row["n_rows"]) == (5, spark.read.parquet(f"{_tables()}/silver_tweet.parquet").count())
