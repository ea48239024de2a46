"""Faults that the ordinary tables do not show, on rows made up for the tests."""

from threadlens.operators import archive, flatten, threads
from threadlens.operators.engagement import engagement_by_account_table
from threadlens.sources import bronze


def test_only_one_complete_json_object_is_a_page(spark):
    # Deliberately corrupted lines, but for the first two.
    lines = ['{"meta":{}}', ' {"data":[{"id":"1"}],"meta":{}} ', '{"meta":{}} junk', '{"meta":{}}{"meta":{}}', '{"meta":{}},{"meta":{}}', "{'meta':{}}", '{"meta":{', "", None, "null", "7", "[{}]"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    assert {r.line_no for r in flatten.scan_pages(df).where("valid").collect()} == {0, 1}
    assert {r.line_no for r in flatten.corrupt_lines(df).collect()} == set(range(2, len(lines)))
    assert flatten.explode_posts(df).count() == 1


def test_a_brand_post_at_the_same_instant_answers_at_once(spark):
    row = lambda id, author, to, at: (id, "c", author, to, f"2024-05-01T{at}.000Z")
    posts = [row("1", "9", "7", "10:00:00"), row("3", "7", None, "10:00:00"), row("2", "7", None, "10:00:00"), row("4", "7", None, "10:30:00"), row("5", "9", "7", "10:10:00"), row("6", "9", "7", "10:40:00"), row("8", "7", None, "12:00:00")]
    df = spark.createDataFrame(posts, "id string, conversation_id string, author_id string, in_reply_to_user_id string, created_at string")
    got = {r.id: (r.brand_post_id, r.response_seconds) for r in threads.brand_response_times(df, "7").collect()}
    assert got == {"1": ("2", 0), "5": ("4", 1200), "6": ("8", 4800)}


def test_search_judges_the_latest_copy(spark):
    rows = [(1, "novaloom old", 1), (1, "edited", 2), (2, "x", 1), (2, "now Novaloom", 2), (3, "none", 1)]
    df = spark.createDataFrame(rows, "id long, text string, archived_at int")
    assert [tuple(r) for r in archive.keyword_search(df, "novaloom").collect()] == [(2, "now Novaloom", 2)]


def test_engagement_of_no_accounts_is_empty(spark):
    posts = spark.createDataFrame([("1", "c", "9", "7", "2024-05-01T10:00:00.000Z")], "id string, conversation_id string, author_id string, in_reply_to_user_id string, created_at string")
    assert engagement_by_account_table(posts, spark.createDataFrame([], "account string")).count() == 0


def test_landing_a_date_again_leaves_nothing_old(spark, scratch):
    def land(*rows):
        bronze.land_lines(spark.createDataFrame(rows, "extract_date string, file_name string, line_no int, line string").selectExpr("to_date(extract_date) extract_date", "file_name", "line_no", "line"), scratch + "/bronze")

    land(("2024-05-01", "a.json", 1, "{}"), ("2024-05-01", "b 1:2.json", 1, "{}"), ("2024-05-02", "c.json", 1, "{}"))
    land(("2024-05-01", "a.json", 1, "{}"), ("2024-05-01", "a.json", 2, "cut"))
    got = sorted((str(r.extract_date), r.file_name, r.line_no, r.line) for r in bronze.read_landed(spark, scratch + "/bronze").collect())
    assert got == [("2024-05-01", "a.json", 1, "{}"), ("2024-05-01", "a.json", 2, "cut"), ("2024-05-02", "c.json", 1, "{}")]


def test_searches_group_only_posts_with_a_matching_copy(spark):
    # Made-up copies: 1 matches at first but not at last, 2 at last, 3 never.
    rows = [(1, "novaloom", 1), (1, "edited", 2), (2, "old", 1), (2, "novaloom!", 2), (3, "other", 1)]
    df = spark.createDataFrame(rows, "id long, text string, archived_at long")
    found = archive.keyword_search(df, "novaloom")
    assert [tuple(r) for r in found.collect()] == [(2, "novaloom!", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [id") < plan.index("Join LeftSemi")  # the semi-join lies below the grouping


def test_slices_are_fetched_side_by_side_and_odd_pages_fail_alone(spark):
    from threadlens.sources.paged import fetch_searches

    def service(name):
        from pyspark import TaskContext

        # Made-up pages: slice 0 has a text where an object belongs, the others name the task that fetched them.
        return lambda cursor: '{"meta": "x"}' if name == "0" else f'{{"task": {TaskContext.get().partitionId()}}}'

    slices = spark.range(0, 16, 1, 1).selectExpr("string(id) AS file_name", "date'2024-05-01' AS extract_date")
    pages = fetch_searches(slices, service).collect()
    assert {r["file_name"]: r["status"] for r in pages} == {"0": "corrupt"} | {str(i): "ok" for i in range(1, 16)}
    assert len({r["line"] for r in pages if r["line"]}) > 4
