"""Streaming jobs: stopping and restarting from the checkpoint loses and repeats nothing."""

import json
import os
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from threadlens.plans import silver
from threadlens.schemas import SILVER_POST
from threadlens.sources import bronze, lake
from threadlens.streaming import alerts
from threadlens.streaming import archive as archive_stream
from threadlens.streaming import incremental, searches
from threadlens.streaming import silver as silver_stream


def _tables(name="odd"):
    return os.path.join(data_dir(), name)


def test_incremental_silver_resumes_after_a_stop(spark, scratch):
    lines = spark.read.parquet(f"{_tables()}/page_lines.parquet").select("extract_date", "file_name", "line_no", "line")
    dates = sorted(r[0] for r in lines.select("extract_date").distinct().collect())
    half = dates[len(dates) // 2]
    b, s, ck = f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/ck"
    bronze.land_lines(lines.where(F.col("extract_date") < half), b)
    incremental.start_incremental_silver(spark, b, s, f"{s}/q", ck, max_files_per_trigger=7).awaitTermination()
    # The job stops; more dates land, one earlier date is landed again; the job restarts.
    bronze.land_lines(lines.where(F.col("extract_date") >= half), b)
    bronze.land_lines(lines.where(F.col("extract_date") == dates[0]), b)
    incremental.start_incremental_silver(spark, b, s, f"{s}/q", ck, max_files_per_trigger=7).awaitTermination()
    streamed = lake.read_table(spark, f"{s}/tweet", SILVER_POST)
    batch_root = f"{scratch}/batch"
    silver.transform(lines, dates, batch_root, f"{batch_root}/q")
    batch = lake.read_table(spark, f"{batch_root}/tweet", SILVER_POST)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def _land_archive_in_two(spark, scratch):
    archive = spark.read.parquet(f"{_tables()}/post_archive.parquet")
    cut = archive.agg(F.expr("percentile_approx(archived_at, 0.5)")).first()[0]
    archive_stream.land_archive(archive.where(F.col("archived_at") < F.lit(cut)), f"{scratch}/landing")
    return archive, cut


def test_archive_dedup_emits_each_post_once_across_restarts(spark, scratch):
    archive, cut = _land_archive_in_two(spark, scratch)
    args = (spark, f"{scratch}/landing", archive.schema, f"{scratch}/out", f"{scratch}/ck")
    archive_stream.start_archive_dedup(*args).awaitTermination()
    archive_stream.land_archive(archive.where(F.col("archived_at") >= F.lit(cut)), f"{scratch}/landing")
    archive_stream.start_archive_dedup(*args).awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == out.select("id").distinct().count() == archive.select("id").distinct().count()
    first = archive.groupBy("id").agg(F.min("archived_at").alias("a"))
    assert out.join(first, (out.id == first.id) & (out.archived_at == first.a)).count() == out.count()


def test_mention_counts_resume(spark, scratch):
    archive, cut = _land_archive_in_two(spark, scratch)
    args = (spark, f"{scratch}/landing", archive.schema, "novaloom", f"{scratch}/hourly", f"{scratch}/ck")
    archive_stream.start_mention_counts(*args).awaitTermination()
    archive_stream.land_archive(archive.where(F.col("archived_at") >= F.lit(cut)), f"{scratch}/landing")
    archive_stream.start_mention_counts(*args).awaitTermination()
    resumed = {r[0]: r[1] for r in archive_stream.read_mention_counts(spark, f"{scratch}/hourly").collect()}
    whole = f"{scratch}/whole"
    archive_stream.land_archive(archive, f"{whole}/landing")
    archive_stream.start_mention_counts(spark, f"{whole}/landing", archive.schema, "novaloom", f"{whole}/hourly", f"{whole}/ck").awaitTermination()
    assert resumed == {r[0]: r[1] for r in archive_stream.read_mention_counts(spark, f"{whole}/hourly").collect()}


def test_mention_counts_survive_future_dates_and_moved_copies(spark, scratch):
    # Made-up posts: one is dated years ahead, one has copies a second apart, one is archived again.
    rows = [
        [(1, "2034-01-01T00:00:00Z", "2024-05-01 10:00:00"), (2, "2024-05-01T09:10:00Z", "2024-05-01 10:00:00")],
        [(2, "2024-05-01T09:10:01Z", "2024-05-02 10:00:00"), (3, "2024-05-02T09:00:00Z", "2024-05-02 10:00:00")],
        [(3, "2024-05-02T09:00:00Z", "2024-05-04 09:00:00"), (4, "2024-05-08T09:00:00Z", "2024-05-08 10:00:00"), (1, "2034-01-01T00:00:00Z", "2024-05-08 10:00:00")],
    ]
    args = None
    for landing in rows:
        posts = spark.createDataFrame(landing, "id long, created_at string, archived_at string")
        posts = posts.select("id", "created_at", F.lit("novaloom!").alias("text"), F.col("archived_at").cast("timestamp_ntz"))
        args = (spark, f"{scratch}/landing", posts.schema, "novaloom", f"{scratch}/mentions", f"{scratch}/ck")
        archive_stream.land_archive(posts, args[1])
        archive_stream.start_mention_counts(*args).awaitTermination()
    got = {f"{r['hour']:%Y-%m-%d %H}": r["n_posts"] for r in archive_stream.read_mention_counts(spark, args[4]).collect()}
    assert got == {"2034-01-01 00": 1, "2024-05-01 09": 1, "2024-05-02 09": 1, "2024-05-08 09": 1}


def test_alerts_are_raised_when_due_and_only_once(spark, scratch):
    posts = "id long, author_id long, conversation_id long, in_reply_to_user_id long, created_at string, archived_at string"
    # Made-up posts: replies 1, 2, 5 and 6 to account 99, which posts 3 and 4.
    landings = [
        ([(1, 5, 10, 99, "2024-05-01T10:00:00Z", "2024-05-01 10:05:00"), (2, 6, 10, 99, "2024-05-01T11:00:00Z", "2024-05-01 11:05:00")], "2024-05-01 12:00:00", set()),
        ([(3, 99, 10, 6, "2024-05-01T10:30:00Z", "2024-05-01 13:05:00")], "2024-05-02 11:00:00", {2}),
        # The answer to 2 comes too late; 5 arrives after its 24 hours; 2 is delivered again.
        ([(4, 99, 10, 6, "2024-05-02T12:30:00Z", "2024-05-02 13:05:00"), (2, 6, 10, 99, "2024-05-01T11:00:00Z", "2024-05-01 11:05:00"), (5, 6, 11, 99, "2024-05-01T00:00:00Z", "2024-05-03 00:00:00")], "2024-05-03 00:00:00", {2, 5}),
        ([(6, 6, 11, 99, "2024-05-03T00:00:00Z", "2024-05-03 00:10:00")], "2024-05-03 23:59:59", {2, 5}),
    ]
    typed = lambda df: df.withColumn("archived_at", F.col("archived_at").cast("timestamp_ntz"))
    for rows, clock, expected in landings:
        landed = typed(spark.createDataFrame(rows, posts))
        landed.write.mode("append").parquet(f"{scratch}/posts")
        typed(spark.createDataFrame([(clock,)], "archived_at string")).write.mode("append").parquet(f"{scratch}/clock")
        args = (spark, f"{scratch}/posts", f"{scratch}/clock", landed.schema, 99, f"{scratch}/alerts", f"{scratch}/ck")
        alerts.start_unanswered_alerts(*args).awaitTermination()
        assert sorted(r["id"] for r in spark.read.schema(alerts.ALERTS).parquet(f"{scratch}/alerts").collect()) == sorted(expected)


def test_searches_go_on_at_the_next_cursor(spark, scratch):
    page = lambda post, token: json.dumps({"data": [{"id": post}], "meta": {"next_token": token}})
    # Made-up searches: one ends well, the others meet a missing, a repeated, a cut and an ambiguous page.
    rows = [("whole", i, None if i == 1 else f"c{i}", page(f"w{i}", f"c{i + 1}" if i < 5 else "")) for i in range(1, 6)]
    rows += [("missing", 1, None, page("m1", "gone")), ("loop", 1, None, page("l1", "x")), ("loop", 2, "x", page("l2", "x"))]
    rows += [("cut", 1, None, page("c1", "x")), ("cut", 2, "x", page("c2", "")[:-4]), ("two", 1, None, page("t1", "x")), ("two", 2, "x", page("t2", "")), ("two", 3, "x", page("t3", ""))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, cursor string, line string")
    service, calls = searches.recorded(lines), []

    def failing(requests):
        calls.append(requests.count())
        if len(calls) == 3:
            raise ConnectionError("the service is down")
        return service(requests)

    searches.ask(lines.select("file_name").distinct(), scratch)
    query = searches.start_search_stream(spark, failing, scratch)
    with pytest.raises(Exception, match="the service is down"):
        query.processAllAvailable()
    assert {r["id"] for r in searches.read_posts(spark, scratch).collect()} == {"w1", "w2", "m1", "l1", "l2", "c1", "t1"}
    query = searches.start_search_stream(spark, failing, scratch)
    query.processAllAvailable()
    query.stop()
    posts = sorted((r["id"], r["page_seq"], r["position"]) for r in searches.read_posts(spark, scratch).collect())
    assert posts == sorted([(f"w{i}", i, 1) for i in range(1, 6)] + [("m1", 1, 1), ("l1", 1, 1), ("l2", 2, 1), ("c1", 1, 1), ("t1", 1, 1)])
    stopped = {tuple(r) for r in searches.read_stopped(spark, scratch).collect()}
    assert stopped == {("missing", "broken"), ("loop", "repeated"), ("cut", "corrupt"), ("two", "repeated")}
    assert calls[:2] == [5, 5] and calls[-1] == 1  # nothing is fetched twice but the batch that failed


def test_recorded_pages_are_not_shuffled_for_each_request(spark, capsys):
    # A made-up page that is delivered twice.
    lines = spark.createDataFrame([("a", 1, None, "{}"), ("a", 1, None, "{}")], "file_name string, line_no int, cursor string, line string")
    found = searches.recorded(lines)(spark.createDataFrame([("a", None), ("b", None)], "file_name string, cursor string"))
    found.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("a", None, "{}")]


def test_silver_daily_counts_update_past_days(spark, scratch):
    posts = spark.read.parquet(f"{_tables()}/silver_tweet.parquet")
    dates = sorted(r[0] for r in posts.select("process_date").distinct().collect())
    half = dates[len(dates) // 2]
    root = f"{scratch}/silver"
    lake.replace_partitions(posts.where(F.col("process_date") < half), root, "process_date")
    for q in silver_stream.start_daily_counts(spark, root, f"{scratch}/out", f"{scratch}/ck"):
        q.awaitTermination()
    lake.replace_partitions(posts.where(F.col("process_date") >= half), root, "process_date")
    for q in silver_stream.start_daily_counts(spark, root, f"{scratch}/out", f"{scratch}/ck"):
        q.awaitTermination()
    got = {r[0]: (r[1], r[2]) for r in silver_stream.read_daily_counts(spark, f"{scratch}/out").collect()}
    from threadlens.functions.dates import created_date

    day = created_date("created_at").alias("d")
    exp = {r[0]: (r[1], r[2]) for r in posts.groupBy(day).agg(F.count("*"), F.count_distinct("id")).collect()}
    assert got == exp
