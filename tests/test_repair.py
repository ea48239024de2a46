"""Damaged run dates are searched again; all others stay as they are.  All posts are made up for the test."""

import datetime as dt
import os

from pages_fixture import D1, D2, EXTRACT_1, EXTRACT_2, landed_rows, lines_df
from threadlens.plans import repair, silver
from threadlens.sources.lake import read_table, replace_partitions

D3 = dt.date(2024, 1, 20)


def _archive(spark):
    posts = [
        (1, "2024-01-02T10:00:00Z", "acme again", dt.datetime(2024, 1, 2, 11)),
        (2, "2024-01-02T22:00:00Z", "after the window of the 2nd, acme", dt.datetime(2024, 1, 2, 23)),
        (3, "2024-01-02T09:00:00Z", "other", dt.datetime(2024, 1, 2, 11)),
    ]
    metrics = "struct<like_count: long, quote_count: long, reply_count: long, retweet_count: long>"
    rows = [(i, 7, i, t, None, None, text, at) for i, t, text, at in posts]
    schema = f"id long, author_id long, conversation_id long, created_at string, in_reply_to_user_id long, public_metrics {metrics}, text string, archived_at timestamp_ntz"
    authors = spark.createDataFrame([(7, "ann", "Ann", None, dt.datetime(2024, 1, 1))], "id long, username string, name string, created_at string, observed_at timestamp_ntz")
    return spark.createDataFrame(rows, schema), authors


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if "=" in d}


def test_only_damaged_dates_are_rebuilt(spark, scratch):
    pages, silver_root = f"{scratch}/pages", f"{scratch}/silver"
    # The first date lacks its second page, the last one holds a cut line only.
    landed = lines_df(spark, landed_rows([(D1, EXTRACT_1[:1]), (D2, EXTRACT_2), (D3, ['{"data":[{"id"'])]))
    replace_partitions(landed, pages, "extract_date")
    silver.transform(landed, [D1, D2, D3], silver_root, f"{silver_root}/quarantine")
    before = _files(scratch)

    def run(name):
        return sorted(tuple(r) for r in repair.repair_damaged_runs(spark, pages, silver_root, *_archive(spark), "acme", f"{scratch}/{name}").collect())

    assert run("first") == [(D1, "acme_20240102_0000.json", "broken"), (D3, "acme_20240120_0000.json", "corrupt")]
    after = _files(scratch)
    assert {f for f in before if str(D2) in f} == {f for f in after if str(D2) in f and after[f] == before.get(f)}
    posts = read_table(spark, f"{silver_root}/tweet")
    assert [r["id"] for r in posts.where(posts.process_date == D1).collect()] == ["1"]
    assert posts.where(posts.process_date == D2).count() == 6
    assert posts.where(posts.process_date == D3).count() == 0
    users = read_table(spark, f"{silver_root}/user")
    assert [r["username"] for r in users.where(users.process_date == D1).collect()] == ["ann"]
    assert read_table(spark, f"{silver_root}/quarantine").count() == 0

    assert run("second") == []
    assert _files(scratch) == after


def test_without_pages_nothing_is_damaged(spark):
    assert repair.damaged_files(lines_df(spark, [])).collect() == []
