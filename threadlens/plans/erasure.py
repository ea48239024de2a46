"""Erasing one account on request: its posts and profiles leave bronze, silver and gold.

Other accounts' replies to it stay.  Run dates without the account keep their files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.pages import page_is_valid, parse_page
from threadlens.plans.gold import build_gold
from threadlens.session import side_by_side
from threadlens.sources.bronze import land_lines, read_landed
from threadlens.sources.lake import existing_partitions, read_table, replace_partitions


def _without(elements: Column, member: str, account: str) -> Column:
    """The elements of a variant array, less those whose ``member`` is the account."""
    # The path is plain: members are fixed names of the page format.
    return F.filter(elements, lambda e: ~F.coalesce(F.try_variant_get(e, f"$.{member}", "string") == F.lit(account), F.lit(False)))


def _edited(members: Column, name: str, elements: Column, kept: Column) -> Column:
    """The members of a JSON object with the array ``name`` cut to ``kept``; untouched without such an array."""
    swap = F.transform_values(members, lambda k, v: F.when(k == F.lit(name), F.to_variant_object(kept)).otherwise(v))
    return F.when(elements.isNull(), members).otherwise(swap)


def _may_name(account: str) -> Column:
    """True for lines that can hold the account at all; its digits may also be written as \\u0030 to \\u0039."""
    return F.col("line").contains(account) | F.col("line").contains("\\u003")


def erase_from_pages(lines: DataFrame, account: str) -> DataFrame:
    """Landed lines without the account: ``line`` edited, or NULL where it has to go, and ``n_erased``.

    Posts by the account and its profile are cut out of valid pages; all else
    in a page keeps its value.  A line that is no page goes whole if it names
    the account in double quotes.  Lines without the account stay byte for byte.
    """
    objects = "map<string,variant>"
    checked = lines.withColumn("_page", F.when(_may_name(account), page_is_valid(parse_page("line"))))
    top = checked.withColumn("_top", F.when(F.col("_page"), F.try_variant_get(F.try_parse_json("line"), "$", objects)))
    parts = top.withColumn("_posts", F.try_variant_get(F.try_element_at("_top", F.lit("data")), "$", "array<variant>")).withColumn(
        "_inc", F.try_variant_get(F.try_element_at("_top", F.lit("includes")), "$", objects)
    )
    parts = parts.withColumn("_users", F.try_variant_get(F.try_element_at("_inc", F.lit("users")), "$", "array<variant>"))
    cut = parts.withColumn("_posts_left", _without(F.col("_posts"), "author_id", account)).withColumn("_users_left", _without(F.col("_users"), "id", account))
    gone = [F.coalesce(F.size(a) - F.size(b), F.lit(0)) for a, b in (("_posts", "_posts_left"), ("_users", "_users_left"))]
    cut = cut.withColumn("_n", F.when(F.col("_top").isNotNull(), gone[0] + gone[1]).otherwise(0))
    includes = F.to_variant_object(_edited(F.col("_inc"), "users", F.col("_users"), F.col("_users_left")))
    page = _edited(F.col("_top"), "data", F.col("_posts"), F.col("_posts_left"))
    page = F.transform_values(page, lambda k, v: F.when((k == F.lit("includes")) & F.col("_inc").isNotNull(), includes).otherwise(v))
    junk = F.col("_top").isNull() & F.col("line").contains(f'"{account}"')
    return cut.select(
        *[c for c in lines.columns if c != "line"],
        F.when(junk, F.lit(None)).when(F.col("_n") > 0, F.to_json(page)).otherwise(F.col("line")).alias("line"),
        F.when(junk, 1).otherwise(F.col("_n")).cast("long").alias("n_erased"),
    )


def _counts(rows: DataFrame, dataset: str, date: str, erased: Column, left: Column) -> DataFrame:
    return rows.groupBy(F.lit(dataset).alias("dataset"), F.col(date).alias("run_date")).agg(erased.alias("n_erased"), left.alias("n_left"))


def _drop_rows(spark: SparkSession, root: str, gone: Column, dates: list, work: str) -> None:
    """Replace the run dates of a silver table by their rows for which ``gone`` doesn't hold, written to ``work`` first."""
    read_table(spark, root).where(F.col("process_date").isin(dates) & ~gone).write.parquet(work)
    replace_partitions(spark.read.parquet(work), root, "process_date", dates)


def erase_account(
    spark: SparkSession, bronze_root: str, silver_root: str, gold_path: str, account: str, brand: str, work: str, quarantine_root: str | None = None
) -> DataFrame:
    """Erase the account from landed pages and silver, then recompute gold; returns what was removed.

    Only run dates that hold the account are written.  Their remaining rows
    go to ``work``, a new folder, before they replace the old ones: a job
    that stops halfway loses nothing and can be run again.  One row per
    dataset (pages, posts, authors) and run date, those with nothing to erase included.
    Quarantined lines that name the account go too, if their table is given.
    """
    landed = read_landed(spark, bronze_root)
    named = [r[0] for r in landed.where(_may_name(account)).select("extract_date").distinct().collect()]
    # Each page is edited once: what is written here is counted, and then replaces the old lines.
    on_named = F.col("extract_date").isin(named)
    erase_from_pages(landed.where(on_named), account).write.parquet(f"{work}/pages")
    pages = spark.read.parquet(f"{work}/pages")
    others = landed.where(~on_named).withColumn("n_erased", F.lit(0).cast("long"))
    report = _counts(pages.unionByName(others), "pages", "extract_date", F.sum("n_erased"), F.count("line"))
    silver = {"posts": ("tweet", "author_id"), "authors": ("user", "id")}
    for dataset, (table, owner) in silver.items():
        own = F.col(owner).eqNullSafe(F.lit(account))
        report = report.unionByName(_counts(read_table(spark, f"{silver_root}/{table}"), dataset, "process_date", F.count_if(own), F.count_if(~own)))
    report.write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    touched: dict[str, list] = {}
    for dataset, date in report.where(F.col("n_erased") > 0).select("dataset", "run_date").collect():
        touched.setdefault(dataset, []).append(date)

    steps = []
    if dates := touched.get("pages"):
        left = pages.where(F.col("extract_date").isin(dates) & F.col("line").isNotNull()).drop("n_erased")
        steps.append(partial(land_lines, left, bronze_root, spark.createDataFrame([(d,) for d in dates], "extract_date date")))
    for dataset, (table, owner) in silver.items():
        if dates := touched.get(dataset):
            steps.append(partial(_drop_rows, spark, f"{silver_root}/{table}", F.col(owner).eqNullSafe(F.lit(account)), dates, f"{work}/{table}"))
    side_by_side(*steps)
    if quarantine_root and existing_partitions(spark, quarantine_root, "process_date"):
        named = F.coalesce(F.col("line").contains(f'"{account}"'), F.lit(False))
        dates = [r[0] for r in read_table(spark, quarantine_root).where(named).select("process_date").distinct().collect()]
        if dates:
            _drop_rows(spark, quarantine_root, named, dates, f"{work}/quarantine")
    build_gold(read_table(spark, f"{silver_root}/tweet"), brand, gold_path)
    return report
