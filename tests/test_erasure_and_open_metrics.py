"""Erasing an account, and silver with whatever metrics the pages carry.  All pages are made up for the test."""

import datetime as dt
import json
import os

from threadlens.operators.audience import author_retention, mention_spikes
from threadlens.operators.graph import conversation_depth
from threadlens.plans import erasure, open_silver, silver
from threadlens.sources.bronze import land_lines, read_landed

DAY = dt.date(2024, 5, 1)


def _lines(spark, texts, day=DAY):
    rows = [(day, "f", n, t) for n, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "extract_date date, file_name string, line_no int, line string")


def test_erasure_cuts_only_the_account(spark):
    page = {
        "data": [{"id": "1", "author_id": "9"}, {"id": "2", "author_id": "8", "text": 'é "9"\n', "x": 1.5, "to": "9", "none": None}],
        "includes": {"users": [{"id": "9"}, {"id": "8", "name": "n"}], "media": [{"id": "9"}]},
        "meta": {"result_count": 2, "newest_id": "9"},
    }
    other = '{ "meta" : {"newest_id":"9"} }'
    texts = [json.dumps(page), other, '{"data":[{"author_id":"9"', "{cut 9", '{"data":[]}']
    got = {r["line_no"]: (r["line"], r["n_erased"]) for r in erasure.erase_from_pages(_lines(spark, texts), "9").collect()}
    page["data"] = page["data"][1:]
    page["includes"]["users"] = page["includes"]["users"][1:]
    assert json.loads(got[1][0]) == page and got[1][1] == 2
    assert got[2] == (other, 0)
    assert got[3] == (None, 1)
    assert got[4] == ("{cut 9", 0)
    assert got[5] == ('{"data":[]}', 0)


def test_dates_without_the_account_keep_their_files(spark, scratch):
    other, later = DAY + dt.timedelta(1), DAY + dt.timedelta(2)
    page = '{"data":[{"id":"%s","author_id":"%s","created_at":"2024-05-01T10:00:00Z"}],"includes":{"users":[{"id":"%s"}]}}'
    lines = _lines(spark, [page % (1, 9, 9), page % (2, 8, 8)]).unionByName(_lines(spark, [page % (3, 8, 8)], other))
    lines = lines.unionByName(_lines(spark, ['{"cut":"9"', "{cut"], later))
    land_lines(lines, f"{scratch}/bronze")
    silver.transform(lines, [DAY, other, later], f"{scratch}/silver", f"{scratch}/quarantine")
    files = lambda day: {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f"={day}" in d and "/quarantine" not in d and "/work" not in d}
    before = {day: files(day) for day in (DAY, other)}

    def erase(work):
        got = erasure.erase_account(spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold", "9", "8", f"{scratch}/{work}", f"{scratch}/quarantine")
        return {(r["dataset"], r["run_date"]): (r["n_erased"], r["n_left"]) for r in got.collect()}

    assert erase("work1") == {
        ("pages", DAY): (2, 2), ("pages", other): (0, 1), ("pages", later): (1, 1),
        ("posts", DAY): (1, 1), ("posts", other): (0, 1), ("authors", DAY): (1, 1), ("authors", other): (0, 1),
    }
    assert files(other) == before[other] and not files(DAY) & before[DAY]
    landed = [(r["extract_date"], r["line"]) for r in read_landed(spark, f"{scratch}/bronze").collect()]
    assert len(landed) == 4 and not any('"9"' in line for _, line in landed)
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/silver/tweet").collect()) == ["2", "3"]
    assert [r["n_tweets"] for r in spark.read.json(f"{scratch}/gold").collect()] == [2]
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["{cut"]
    after = files(DAY)
    assert all(erased == 0 for erased, _ in erase("work2").values()) and files(DAY) == after


def test_each_page_is_edited_once(spark, scratch, monkeypatch):
    lines = _lines(spark, ['{"data":[{"id":"1","author_id":"9"}]}', '{"data":[]}'])
    land_lines(lines, f"{scratch}/bronze")
    silver.transform(lines, [DAY], f"{scratch}/silver", f"{scratch}/quarantine")
    plans = []
    count = lambda rows, *args, counts=erasure._counts: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or counts(rows, *args)
    monkeypatch.setattr(erasure, "_counts", count)
    got = erasure.erase_account(spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold", "9", "8", f"{scratch}/work").collect()
    assert ("pages", DAY, 1, 2) in [tuple(r) for r in got]
    assert not any("json" in plan.lower() for plan in plans)  # what is counted was written before


def test_every_metric_is_kept_under_its_own_name(spark, scratch):
    metrics = {"like_count": 1, "Like_Count": 2, "text": 3, "a b.c`d": 4, "half": 0.5, "word": "6", "none": None, "process_date": 7}
    texts = [json.dumps({"data": [{"id": "1", "text": "t", "public_metrics": metrics}, {"id": "2"}], "includes": {"users": [{"id": "5", "verified": True}]}}), "{cut"]
    later = _lines(spark, [json.dumps({"data": [{"id": "3", "public_metrics": {"new": 8}}]})], DAY + dt.timedelta(1))
    open_silver.transform(_lines(spark, texts).unionByName(later), scratch)
    got = {(r["id"], r["metric"]): r["value"] for r in open_silver.read_metrics(spark, scratch).collect()}
    assert got == {("1", "like_count"): 1, ("1", "Like_Count"): 2, ("1", "text"): 3, ("1", "a b.c`d"): 4, ("1", "process_date"): 7, ("3", "new"): 8}
    assert [r["verified"] for r in spark.read.parquet(f"{scratch}/user").collect()] == ["true"]


def test_pages_without_metrics_give_no_rows(spark, scratch):
    open_silver.transform(_lines(spark, ['{"meta":{}}', '{"data":[{"id":"1"}]}']), scratch)
    assert open_silver.read_metrics(spark, scratch).collect() == []


def test_long_reply_chain_and_missing_posts(spark):
    links = [(i, i - 1) for i in range(2, 301)] + [(400, 500), (401, None)]  # 500 is newer, so 400 starts a thread
    archive = [(300, 7), (10, 7), (400, 8), (401, 8), (999, None)]
    posts = spark.createDataFrame([(i, c, dt.datetime(2024, 5, 1)) for i, c in archive], "id long, conversation_id long, archived_at timestamp_ntz")
    got = conversation_depth(posts, spark.createDataFrame(links, "id long, in_reply_to_status_id long")).collect()
    assert {tuple(r) for r in got} == {(7, 2, 299, 300), (8, 2, 0, 400)}


def test_spike_needs_a_full_week_before(spark):
    start = dt.datetime(2024, 5, 1)
    hours = [(0, 1), (100, 9), (168, 4), (169, 1)]
    rows = [
        (f"{h}-{n}", f"c{n % 2}", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ"), "@brand hello")
        for h, count in hours
        for n in range(count)
    ]
    got = mention_spikes(spark.createDataFrame(rows, "id string, conversation_id string, created_at string, text string"), "brand").collect()
    assert [tuple(r) for r in got] == [(start + dt.timedelta(hours=168), 4, 10 / 168, "c0", 2)]


def test_retention_fills_silent_weeks(spark):
    rows = [("a", "2024-05-05T23:00:00Z"), ("a", "2024-05-20"), ("a", "2024-05-21"), ("b", "2024-05-06"), ("c", "junk"), ("brand", "2024-05-06"), (None, "2024-05-06")]
    posts = spark.createDataFrame([(a, "brand", t) for a, t in rows], "author_id string, in_reply_to_user_id string, created_at string")
    got = sorted(tuple(r) for r in author_retention(posts, "brand").collect())
    first, second = dt.date(2024, 4, 29), dt.date(2024, 5, 6)
    assert got == [(first, 0, 1, 1), (first, 1, 1, 0), (first, 2, 1, 0), (first, 3, 1, 1), (second, 0, 1, 1), (second, 1, 1, 0), (second, 2, 1, 0)]
