"""End to end on a hand-derived fixture: landed pages -> silver -> gold."""

from pages_fixture import BRAND, D1, D2, EXPECTED_GOLD, EXTRACT_1, landed_rows, lines_df
from pyspark.sql import functions as F

from threadlens.operators.engagement import daily_engagement
from threadlens.plans import gold, silver
from threadlens.schemas import SILVER_POST, SILVER_USER
from threadlens.sources import bronze, lake


def _land_and_transform(spark, scratch, rows):
    lines = lines_df(spark, rows)
    bronze.land_lines(lines, f"{scratch}/bronze")
    landed = bronze.read_landed(spark, f"{scratch}/bronze")
    dates = sorted({r[0] for r in rows})
    silver.transform(landed, dates, f"{scratch}/silver", f"{scratch}/quarantine")
    return lake.read_table(spark, f"{scratch}/silver/tweet", SILVER_POST)


def test_silver_counts(spark, scratch):
    posts = _land_and_transform(spark, scratch, landed_rows())
    assert posts.count() == 11
    assert posts.select("id").distinct().count() == 8
    users = lake.read_table(spark, f"{scratch}/silver/user", SILVER_USER)
    assert users.count() == 7
    assert users.select("id").distinct().count() == 3
    text = posts.where("id = '4'").select("text").first()[0]
    assert text == "#acme ação 🚀\nsecond line"


def test_gold_from_two_extracts(spark, scratch):
    posts = _land_and_transform(spark, scratch, landed_rows())
    gold.build_gold(posts, BRAND, f"{scratch}/gold")
    got = {r["created_date"]: tuple(r)[1:] for r in gold.read_gold(spark, f"{scratch}/gold").collect()}
    assert got == EXPECTED_GOLD


def test_later_extract_rewrites_earlier_day(spark, scratch):
    posts = _land_and_transform(spark, scratch, landed_rows(((D1, EXTRACT_1),)))
    row = daily_engagement(posts, BRAND).where("created_date = '2024-01-01'").first()
    assert (row["n_tweets"], row["n_conversation"], row["brand_conversation"], row["reply_brand"]) == (3, 1, 2, 3)


def test_day_ignores_session_time_zone(spark, scratch):
    posts = _land_and_transform(spark, scratch, landed_rows())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {r["created_date"]: tuple(r)[1:] for r in daily_engagement(posts, BRAND).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == EXPECTED_GOLD


def test_rerun_changes_nothing(spark, scratch):
    rows = landed_rows()
    first = _land_and_transform(spark, scratch, rows)
    before = sorted(map(tuple, first.collect()), key=repr)
    again = _land_and_transform(spark, scratch, rows)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_gold_is_a_single_file(spark, scratch):
    posts = _land_and_transform(spark, scratch, landed_rows())
    gold.build_gold(posts, BRAND, f"{scratch}/gold", single_file=True)
    files = spark.read.json(f"{scratch}/gold").select(F.input_file_name()).distinct().count()
    assert files == 1
    assert D2 in {r[0] for r in gold.read_gold(spark, f"{scratch}/gold").select("created_date").collect()}
    assert D1 in EXPECTED_GOLD


def test_refresh_rewrites_only_changed_days(spark, scratch):
    import os

    from conftest import data_dir

    posts = spark.read.parquet(os.path.join(data_dir(), "odd", "silver_tweet.parquet"))
    brand = "1287744903"
    before = posts.where("process_date < '2024-06-10'")
    after = posts.where("process_date >= '2024-06-10'")
    root = f"{scratch}/gold"
    gold.write_gold_by_day(daily_engagement(before, brand), root)
    old = {r["created_date"]: tuple(r) for r in gold.read_gold_by_day(spark, root).collect()}
    changed = {r["created_date"] for r in gold.refresh_gold(spark, posts, after, brand, root).collect()}
    new = {r["created_date"]: tuple(r) for r in daily_engagement(posts, brand).collect()}
    assert changed == {d for d, row in new.items() if old.get(d) != row}
    assert {r["created_date"]: tuple(r) for r in gold.read_gold_by_day(spark, root).collect()} == new
