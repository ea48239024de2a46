"""Edge inputs: quiet days, corrupt lines, reruns and odd post times."""

import datetime as dt
import os
from pages_fixture import lines_df
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, weekday
from threadlens.operators import flatten
from threadlens.operators.chains import cursor_chain_audit
from threadlens.plans import silver
from threadlens.schemas import SILVER_POST, SILVER_POST_COLUMNS
from threadlens.sources import lake

D = dt.date(2024, 2, 1)


def _rows(*lines):
    return [(D, "f.json", i, None if i == 1 else f"c{i}", line) for i, line in enumerate(lines, start=1)]


def test_quiet_day_gives_empty_partition_with_full_schema(spark, scratch):
    lines = lines_df(spark, _rows('{"meta":{}}'))
    silver.transform(lines, [D], f"{scratch}/silver", f"{scratch}/q")
    posts = lake.read_table(spark, f"{scratch}/silver/tweet", SILVER_POST)
    assert posts.count() == 0
    assert posts.columns == SILVER_POST_COLUMNS + ["process_date"]


def test_missing_reply_target_is_a_null_column(spark):
    lines = lines_df(spark, _rows('{"data":[{"id":"1","text":"x"}]}'))
    posts = silver.posts_of(lines)
    row = posts.first()
    assert "in_reply_to_user_id" in posts.columns and row["in_reply_to_user_id"] is None


def test_empty_data_gives_no_rows(spark):
    lines = lines_df(spark, _rows('{"data":[],"meta":{"result_count":0}}'))
    assert flatten.explode_posts(lines).count() == 0


def test_extra_metric_member_is_ignored(spark):
    lines = lines_df(spark, _rows('{"data":[{"id":"1","public_metrics":{"like_count":3,"impression_count":99}}]}'))
    row = silver.posts_of(lines).first()
    assert row["like_count"] == 3 and "impression_count" not in silver.posts_of(lines).columns


def test_truncated_line_is_quarantined_not_counted(spark, scratch):
    # The second line is cut short on purpose, as when a landing stops mid-write.
    lines = lines_df(spark, _rows('{"data":[{"id":"1"}],"meta":{"next_token":"c2"}}', '{"data":[{"id":"2"'))
    assert silver.posts_of(lines).count() == 1
    bad = flatten.corrupt_lines(lines).collect()
    assert [(r["line_no"], r["n_chars"]) for r in bad] == [(2, 18)]
    silver.transform(lines, [D], f"{scratch}/silver", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_bad_post_times(spark):
    df = spark.createDataFrame([(s,) for s in ["not a date", "", None, "2024-13-45T00:00:00Z", "2024-05-03T23:30:00.000Z", "yesterday"]], "s string")
    got = {r[0]: (r[1], r[2]) for r in df.select("s", created_date("s").alias("d"), weekday(created_date("s"))).collect()}
    assert got["2024-05-03T23:30:00.000Z"] == (dt.date(2024, 5, 3), "Fri")
    assert all(v == (None, None) for k, v in got.items() if k != "2024-05-03T23:30:00.000Z")


def test_rerun_with_no_rows_clears_only_that_date(spark, scratch):
    other = dt.date(2024, 2, 2)
    rows = _rows('{"data":[{"id":"1","created_at":"2024-02-01T00:00:00Z"}]}') + [
        (other, "g.json", 1, None, '{"data":[{"id":"9"}]}')
    ]
    silver.transform(lines_df(spark, rows), [D, other], f"{scratch}/silver", f"{scratch}/q")
    silver.transform(lines_df(spark, _rows('{"meta":{}}')), [D], f"{scratch}/silver", f"{scratch}/q")
    back = lake.read_table(spark, f"{scratch}/silver/tweet", SILVER_POST)
    assert {r["process_date"]: r["n"] for r in back.groupBy("process_date").agg(F.count("*").alias("n")).collect()} == {other: 1}


def test_cursor_chains(spark):
    # Made-up landed files; the last line of cut.json is cut short on purpose.
    rows = [
        (D, "ok.json", 1, None, '{"meta":{"next_token":"t2"}}'),
        (D, "ok.json", 2, "t2", '{"data":[{"id":"1"}],"meta":{"next_token":""}}'),
        (D, "rep.json", 1, None, '{"meta":{"next_token":"t2"}}'),
        (D, "rep.json", 2, "t2", '{"meta":{}}'),
        (D, "rep.json", 3, "t2", '{"meta":{}}'),
        (D, "broken.json", 1, None, '{"meta":{"next_token":"zz"}}'),
        (D, "cut.json", 1, None, '{"meta":{"next_token":"t2"}}'),
        (D, "cut.json", 2, "t2", '{"meta":'),
    ]
    audit = {r["file_name"]: (r["status"], r["n_reached"], r["n_unreached"]) for r in cursor_chain_audit(lines_df(spark, rows)).collect()}
    assert audit == {
        "ok.json": ("ok", 2, 0),
        "rep.json": ("repeated", 1, 2),
        "broken.json": ("broken", 1, 0),
        "cut.json": ("corrupt", 1, 0),
    }


def test_inferred_pages_show_extra_members(spark, scratch):
    from threadlens.sources import bronze

    # Made-up pages: an extra metric member, then a line cut short on purpose.
    lines = lines_df(spark, _rows('{"data":[{"id":"1","public_metrics":{"like_count":3,"impression_count":99}}]}', '{"data":'))
    bronze.land_lines(lines, f"{scratch}/b")
    inferred = bronze.read_pages(spark, f"{scratch}/b", infer=True)
    assert "impression_count" in inferred.schema["data"].dataType.elementType["public_metrics"].dataType.names
    declared = bronze.read_pages(spark, f"{scratch}/b")
    assert "impression_count" not in declared.schema["data"].dataType.elementType["public_metrics"].dataType.names
    rows = declared.select("data", "_corrupt_record").collect()
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1


def test_csv_keeps_null_and_empty_apart(spark, scratch):
    # Invented values: empty strings, NULLs, quotes, newlines and a leading space.
    rows = [("", "x", None), (None, "", 'a"b'), ("q", None, " \nz")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    lake.export_csv(df, f"{scratch}/csv")
    back = lake.read_csv_export(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


# Made-up recorded pages; cut.json ends with a page cut short on purpose.
RECORDED = [
    (D, "ok.json", 1, None, '{"meta":{"next_token":"t2"}}'),
    (D, "ok.json", 3, "t2", '{"data":[{"id":"1"}],"meta":{"next_token":""}}'),
    (D, "ok.json", 2, "t9", '{"meta":{"next_token":"never asked for"}}'),
    (D, "rep.json", 1, None, '{"meta":{"next_token":"t2"}}'),
    (D, "rep.json", 2, "t2", '{"meta":{}}'),
    (D, "rep.json", 3, "t2", '{"meta":{}}'),
    (D, "loop.json", 1, None, '{"meta":{"next_token":"t2"}}'),
    (D, "loop.json", 2, "t2", '{"meta":{"next_token":"t2"}}'),
    (D, "cut.json", 1, None, '{"meta":{"next_token":"t2"}}'),
    (D, "cut.json", 2, "t2", '{"meta":'),
    (D, "lost.json", 1, None, '{"meta":{"next_token":"t2"}}'),
]
FAILURES = {"rep.json": "repeated", "loop.json": "repeated", "cut.json": "corrupt", "lost.json": "broken"}


def test_replayed_chains_report_failures(spark):
    from threadlens.operators.chains import replay_chains

    got = replay_chains(lines_df(spark, RECORDED)).collect()
    assert {r["file_name"]: r["status"] for r in got if r["status"] != "ok"} == FAILURES
    ok = sorted((r["file_name"], r["page_seq"], r["line_no"], r["n_posts"]) for r in got if r["status"] == "ok")
    assert ok == [("ok.json", 1, 1, 0), ("ok.json", 2, 3, 1)]


def test_searches_of_a_service_are_landed_whole_or_not_at_all(spark, scratch):
    from threadlens.sources import bronze
    from threadlens.sources.paged import fetch_searches, land_searches

    answers = {(r[1], r[3]): r[4] for r in RECORDED if r[1] != "rep.json"}

    def service(name):
        return lambda cursor: answers[name, cursor]

    def run(names, n):
        slices = spark.createDataFrame([(f, D) for f in names], "file_name string, extract_date date")
        fetch_searches(slices, service).write.parquet(f"{scratch}/fetched-{n}")
        failed = land_searches(spark.read.parquet(f"{scratch}/fetched-{n}"), f"{scratch}/bronze")
        landed = sorted((r["file_name"], r["line_no"], r["line"]) for r in bronze.read_landed(spark, f"{scratch}/bronze").collect())
        return {r["file_name"]: r["status"] for r in failed.collect()}, landed

    failed, landed = run(["ok.json", "loop.json", "cut.json", "lost.json"], 1)
    assert failed == {f: s for f, s in FAILURES.items() if f != "rep.json"}
    assert landed == [("ok.json", 1, RECORDED[0][4]), ("ok.json", 2, RECORDED[1][4])]
    # The date is fetched again and every slice fails: nothing old stays.
    assert run(["cut.json"], 2) == ({"cut.json": "corrupt"}, [])
