"""Archive -> bronze: the keyword search of a run, packed into raw JSON pages.

A run on date D searches [D-2 22:00, D 22:00) UTC for posts mentioning the
keyword.  Pages hold ten posts, newest first (ties by larger id), with the
latest profiles of their authors; every page but the last carries the
cursor of the next one.  Runs do not depend on each other, so a range of
dates is extracted in one pass: each post is assigned to its two runs from
its own time and nothing is looped over per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.dates import iso_instant, window_end, window_start
from threadlens.operators.archive import PAGE_SIZE, SLICES_PER_RUN, assign_runs, chains_with_posts, keyword_search, number_pages, pack_pages

RUN_KEYS = ["extract_date"]


def run_file_name(keyword: str, run_date: F.Column) -> F.Column:
    """Landed file of a run: ``<keyword>_<yyyyMMdd>.json``."""
    return F.concat(F.lit(f"{keyword}_"), F.date_format(run_date, "yyyyMMdd"), F.lit(".json"))


def slice_file_name(keyword: str, run_date: F.Column, slice_no: F.Column) -> F.Column:
    """Landed file of one hourly slice of a run: ``<keyword>_<yyyyMMdd>_<ssss>.json``."""
    return F.concat(
        F.lit(f"{keyword}_"), F.date_format(run_date, "yyyyMMdd"), F.lit("_"), F.lpad(slice_no.cast("string"), 4, "0"), F.lit(".json")
    )


def _token(chain: Sequence[F.Column], page_no: F.Column) -> F.Column:
    return F.substring(F.sha2(F.concat_ws("|", *[c.cast("string") for c in chain], page_no.cast("string")), 256), 1, 20)


def search_runs(archive: DataFrame, keyword: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Latest copies of matching posts, one row per (post, run) whose window holds it."""
    t = iso_instant("created_at")
    in_reach = (t >= window_start(F.lit(min(run_dates)))) & (t < window_end(F.lit(max(run_dates))))
    return assign_runs(keyword_search(archive, keyword, in_reach), list(run_dates))


def extract_pages(
    archive: DataFrame, authors: DataFrame, keyword: str, run_dates: Sequence[dt.date], per_slice: bool = False
) -> DataFrame:
    """Pages of the keyword search for each run date, as JSON lines.

    ``per_slice=False`` numbers pages over the whole run (one chain per
    run); ``per_slice=True`` gives each hourly slice its own chain.  A run
    or slice without posts still gets one page without data.  Returns
    extract_date, [slice,] page_no, n_posts, file_name, cursor, line.
    """
    spark = archive.sparkSession
    runs = search_runs(archive, keyword, run_dates)
    numbered = number_pages(runs, per_slice=per_slice)
    chain = ["extract_date", "slice"] if per_slice else ["extract_date"]
    pages = pack_pages(numbered, authors, chain + ["page_no"])

    # Chains without any post still get one page without data.
    calendar = spark.createDataFrame([(d,) for d in run_dates], "extract_date date")
    if per_slice:
        calendar = calendar.select("extract_date", F.explode(F.sequence(F.lit(0), F.lit(SLICES_PER_RUN - 1))).alias("slice"))
    empty = calendar.join(chains_with_posts(runs, per_slice), chain, "left_anti").select(
        *chain,
        F.lit(1).alias("page_no"),
        F.lit(None).cast(pages.schema["data"].dataType).alias("data"),
        F.lit(None).cast(pages.schema["users"].dataType).alias("users"),
        F.lit(0).alias("n_posts"),
        F.lit(None).cast("long").alias("newest_id"),
        F.lit(None).cast("long").alias("oldest_id"),
        F.lit(0).cast("long").alias("n_chain"),
    )
    pages = pages.unionByName(empty).withColumn("_last", F.greatest(F.ceil(F.col("n_chain") / F.lit(PAGE_SIZE)), F.lit(1)))
    chain_cols = [F.lit(keyword)] + [F.col(c) for c in chain]
    next_token = F.when(F.col("page_no") < F.col("_last"), _token(chain_cols, F.col("page_no") + 1))
    cursor = F.when(F.col("page_no") > 1, _token(chain_cols, F.col("page_no")))
    meta = F.struct(
        F.when(F.col("n_posts") > 0, F.col("newest_id").cast("string")).alias("newest_id"),
        next_token.alias("next_token"),
        F.when(F.col("n_posts") > 0, F.col("oldest_id").cast("string")).alias("oldest_id"),
        F.col("n_posts").cast("long").alias("result_count"),
    )
    includes = F.when(F.size("users") > 0, F.struct(F.col("users").alias("users")))
    page = F.struct(F.col("data"), includes.alias("includes"), meta.alias("meta"))
    file_name = slice_file_name(keyword, F.col("extract_date"), F.col("slice")) if per_slice else run_file_name(keyword, F.col("extract_date"))
    return pages.select(
        *chain,
        F.col("page_no").cast("int").alias("page_no"),
        F.col("n_posts").cast("int").alias("n_posts"),
        "newest_id",
        "oldest_id",
        F.coalesce(F.size("users"), F.lit(0)).cast("int").alias("n_users"),
        file_name.alias("file_name"),
        cursor.alias("cursor"),
        F.to_json(page).alias("line"),
    )


def as_landed_lines(pages: DataFrame) -> DataFrame:
    """Pages as landed lines: extract_date, file_name, line_no (= page number), cursor, line."""
    return pages.select("extract_date", "file_name", F.col("page_no").alias("line_no"), "cursor", "line")
