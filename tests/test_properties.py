"""Properties checked against brute force or exact round trips."""

import datetime as dt
import os
from collections import Counter

import pytest
from conftest import data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadlens.functions.pages import parse_page
from threadlens.operators import archive as arc
from threadlens.operators.engagement import daily_engagement, engagement_by_account
from threadlens.plans import extract, jobs
from threadlens.sources import bronze

POST_SCHEMA = "author_id string, conversation_id string, created_at string, id string, in_reply_to_user_id string, process_date date"


def brute_force_gold(rows, brand):
    """The pairwise left self-join of the definition, in plain Python."""
    def day(s):
        try:
            return dt.date.fromisoformat(s[:10]) if s and len(s) >= 10 and s[4] == "-" and s[7] == "-" else None
        except ValueError:
            return None

    brand_rows = [r for r in rows if r[0] == brand]
    out = {}
    for r in rows:
        d = day(r[2])
        partners = [b for b in brand_rows if r[1] is not None and b[1] == r[1] and r[0] is not None and b[0] != r[0]]
        g = out.setdefault(d, [set(), set(), 0, 0])
        if r[3] is not None:
            g[0].add(r[3])
        if r[1] is not None:
            g[1].add(r[1])
        g[2] += len(partners)
        if r[4] == brand:
            g[3] += max(len(partners), 1)
    return {d: (len(a), len(b), c, e) for d, (a, b, c, e) in out.items()}


ids = st.sampled_from(["1", "2", "3", "4", None])
users = st.sampled_from(["7", "8", "9", None])
times = st.sampled_from(["2024-01-01T10:00:00Z", "2024-01-02T23:59:59.000Z", "junk", None, "2024-01-03"])
post_rows = st.lists(st.tuples(users, st.sampled_from(["c1", "c2", None]), times, ids, users), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=post_rows)
def test_weighted_sums_equal_pairwise_join(spark, rows):
    df = spark.createDataFrame([r + (dt.date(2024, 1, 5),) for r in rows], POST_SCHEMA)
    got = {r["created_date"]: tuple(r)[1:5] for r in daily_engagement(df, "7").collect()}
    assert got == brute_force_gold(rows, "7")
    multi = {(r["account_id"], r["created_date"]): tuple(r)[2:6] for r in engagement_by_account(df, ["7", "8"]).collect()}
    for account in ("7", "8"):
        for d, v in brute_force_gold(rows, account).items():
            assert multi[(int(account), d)] == v


def test_packed_pages_unpack_to_every_post_once_per_run(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    archive = spark.read.parquet(f"{tables}/post_archive.parquet")
    authors = spark.read.parquet(f"{tables}/author_archive.parquet")
    runs = [dt.date(2024, 5, 20), dt.date(2024, 5, 21)]
    pages = extract.extract_pages(archive, authors, "novaloom", runs, per_slice=True)
    assert pages.where("n_posts > 10").count() == 0
    unpacked = pages.select("extract_date", F.explode(parse_page("line").getField("data")).alias("p")).select(
        "extract_date", F.col("p.id").cast("long").alias("id")
    )
    expected = extract.search_runs(archive, "novaloom", runs).select("extract_date", "id")
    assert Counter(map(tuple, unpacked.collect())) == Counter(map(tuple, expected.collect()))
    # Each slice is one chain: every page but the last names the next one's cursor.
    chains = pages.groupBy("file_name").agg(F.count("*").alias("n"), F.count("cursor").alias("with_cursor")).collect()
    assert all(r["with_cursor"] == r["n"] - 1 for r in chains)


def test_backfill_equals_daily_runs(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    together = jobs.backfill(spark, tables, first="2024-05-26", last="2024-05-28")
    one_by_one = None
    for d in ("2024-05-26", "2024-05-27", "2024-05-28"):
        r = jobs.scheduled_daily_run(spark, tables, run_date=d)
        one_by_one = r if one_by_one is None else one_by_one.unionByName(r)
    assert Counter(map(tuple, together.collect())) == Counter(map(tuple, one_by_one.collect()))


def test_page_to_json_laws(spark):
    tables = os.path.join(data_dir(), "odd")
    out = jobs.page_to_json(spark, tables)
    lines = spark.read.parquet(f"{tables}/page_lines.parquet")
    joined = out.join(lines, ["file_name", "line_no"])
    same = joined.where(F.to_json(parse_page("json")) != F.to_json(parse_page("line"))).count()
    assert same == 0
    assert out.where(F.col("json").contains("\n")).count() == 0
    assert out.where(F.col("json").contains("\\u00")).count() == 0
    assert out.where(F.col("json").rlike("[^\\x00-\\x7F]")).count() > 0


def test_paged_source_follows_the_same_chains_as_the_audit(spark):
    tables = os.path.join(data_dir(), "odd")
    pages = jobs.paged_source(spark, tables)
    audit = jobs.cursor_chain_audit(spark, tables)
    ok = {r["file_name"]: r["n_reached"] for r in audit.where("status = 'ok'").collect()}
    got = Counter(r["file_name"] for r in pages.collect())
    assert dict(got) == {f: n for f, n in ok.items() if n > 0}
    seqs = pages.groupBy("file_name").agg(F.max("page_seq").alias("m"), F.count("*").alias("n")).collect()
    assert all(r["m"] == r["n"] for r in seqs)


def test_landing_round_trip_keeps_bytes(spark, scratch):
    tables = os.path.join(data_dir(), "odd")
    lines = spark.read.parquet(f"{tables}/page_lines.parquet").select("extract_date", "file_name", "line_no", "line")
    bronze.land_lines(lines, f"{scratch}/b")
    back = bronze.read_landed(spark, f"{scratch}/b")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, lines.collect()))


def test_long_files_are_landed_in_blocks(spark, scratch):
    def land(n):
        rows = spark.range(1, n + 1).selectExpr("date'2024-05-01' extract_date", "'f' file_name", "cast(id as int) line_no", "concat('line ', id) line")
        bronze.land_lines(rows, scratch)
        return {r["line_no"]: r["line"] for r in bronze.read_landed(spark, scratch).collect()}

    for n in (1203, 501, 500):  # a shorter run leaves nothing of a longer one
        assert land(n) == {i: f"line {i}" for i in range(1, n + 1)}


def test_extraction_windows_two_consecutive_runs(spark):
    posts = spark.createDataFrame(
        [(1, "2024-05-03T22:00:00Z"), (2, "2024-05-03T21:59:59.999Z"), (3, "bad")], "id long, created_at string"
    )
    got = sorted((r["id"], r["extract_date"]) for r in arc.extraction_windows(posts).collect())
    assert got == [(1, dt.date(2024, 5, 4)), (1, dt.date(2024, 5, 5)), (2, dt.date(2024, 5, 3)), (2, dt.date(2024, 5, 4))]


def test_keyword_token_rules(spark):
    texts = ["@Novaloom hi", "#NOVALOOM", "novaloom's", "(novaloom)", "novaloomcorp", "xnovaloom", "novaloom_help", "#novaloom2024", "ünovaloom", "café novaloom!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    from threadlens.functions.text import mentions

    got = [r["text"] for r in df.where(mentions("text", "novaloom")).orderBy("id").collect()]
    assert got == ["@Novaloom hi", "#NOVALOOM", "novaloom's", "(novaloom)", "café novaloom!"]


def test_post_state_merge_is_idempotent_and_incremental(spark, scratch):
    from threadlens.plans import state

    posts = spark.read.parquet(os.path.join(data_dir(), "odd", "silver_tweet.parquet"))
    dates = sorted(r[0] for r in posts.select("process_date").distinct().collect())
    table, whole = f"{scratch}/merged", f"{scratch}/whole"
    files = lambda day: {f for f in spark.read.parquet(table).inputFiles() if f"process_date={day}/" in f}
    # A few dates one by one, an earlier one again, then the rest.
    for merged in ([dates[0]], [dates[1]], [dates[2]], [dates[1]], dates[3:]):
        before = files(dates[0]) if merged != [dates[0]] else None
        state.merge_posts(posts.where(F.col("process_date").isin(merged)), table)
        assert before is None or files(dates[0]) == before  # other dates keep their files
    state.merge_posts(posts, whole)
    by_date, at_once = (state.current_posts(spark.read.parquet(path)) for path in (table, whole))
    assert by_date.count() == posts.select("id").where("id is not null").distinct().count()
    assert Counter(map(tuple, by_date.collect())) == Counter(map(tuple, at_once.collect()))


def test_profile_upsert_is_idempotent(spark, scratch):
    from threadlens.plans import state

    obs = spark.read.parquet(os.path.join(data_dir(), "odd", "author_archive.parquet"))
    first, second = obs.where("observed_at < '2024-06-01'"), obs.where("observed_at >= '2024-06-01'")
    state.upsert_profile_table(spark, first, None, f"{scratch}/v1")
    state.upsert_profile_table(spark, second, f"{scratch}/v1", f"{scratch}/v2")
    state.upsert_profile_table(spark, second, f"{scratch}/v2", f"{scratch}/v3")
    state.upsert_profile_table(spark, obs, None, f"{scratch}/all")
    v3 = Counter(map(tuple, spark.read.parquet(f"{scratch}/v3").collect()))
    assert v3 == Counter(map(tuple, spark.read.parquet(f"{scratch}/v2").collect()))
    assert v3 == Counter(map(tuple, spark.read.parquet(f"{scratch}/all").collect()))


def test_extract_to_bronze_pages_follow_the_search_order(spark):
    import json

    import duckdb

    tables = os.path.join(data_dir(), "odd")
    got = sorted(jobs.extract_to_bronze(spark, tables, run_date="2024-05-21").collect(), key=lambda r: r["page_no"])
    con = duckdb.connect()
    inst = (
        "CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z') "
        "THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
    )
    expected = [
        str(r[0])
        for r in con.execute(
            f"""
            WITH latest AS (SELECT DISTINCT ON (id) * FROM '{tables}/post_archive.parquet' ORDER BY id, archived_at DESC),
            m AS (SELECT id, {inst} AS t FROM latest
                  WHERE coalesce(regexp_matches(lower(text), '(^|[^\\p{{L}}\\p{{N}}_])novaloom($|[^\\p{{L}}\\p{{N}}_])'), false))
            SELECT id FROM m WHERE t >= TIMESTAMP '2024-05-19 22:00:00' AND t < TIMESTAMP '2024-05-21 22:00:00'
            ORDER BY t DESC, id DESC
            """
        ).fetchall()
    ]
    pages = [json.loads(r["line"]) for r in got]
    ids = [p["id"] for page in pages for p in page.get("data", [])]
    assert ids == expected
    assert [r["page_no"] for r in got] == list(range(1, len(got) + 1))
    assert all(len(page.get("data", [])) == r["n_posts"] <= 10 for page, r in zip(pages, got))
    assert all(("next_token" in page["meta"]) == (i < len(pages) - 1) for i, page in enumerate(pages))
    for page in pages:
        authors = {p["author_id"] for p in page.get("data", []) if "author_id" in p}
        users = {u["id"] for u in page.get("includes", {}).get("users", [])}
        assert users <= authors


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_long_form_engagement_equals_wide(spark, tables):
    posts = spark.read.parquet(os.path.join(data_dir(), tables, "silver_tweet.parquet"))
    tracked = spark.read.parquet(os.path.join(data_dir(), tables, "tracked_accounts.parquet"))
    accounts = sorted(str(r[0]) for r in tracked.select("account_id").collect())
    wide = engagement_by_account(posts, accounts)
    from threadlens.operators.engagement import engagement_by_account_table

    long = engagement_by_account_table(posts, tracked.select(F.col("account_id").alias("account")))
    assert long.columns == wide.columns
    assert Counter(map(tuple, long.collect())) == Counter(map(tuple, wide.collect()))
