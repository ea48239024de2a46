"""Searching the post archive: the re-aimed keyword search and its paging.

The archive holds typed posts (BIGINT ids) in arrival order, with late
arrivals and re-archived copies.  A search takes each post's latest copy,
keeps those in a time range that mention the keyword as a token, and
returns them with the profiles of their authors, cut into pages the way a
paged search service returns them: newest first, ties by larger id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import hour_slice, iso_instant, run_dates_of, window_end, window_start
from threadlens.functions.text import mentions

POST_FIELDS = ["author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "public_metrics", "text"]
PAGE_SIZE = 10
SLICES_PER_RUN = 48


def latest_copy(archive: DataFrame, key: str = "id", order: str = "archived_at") -> DataFrame:
    """One row per ``key``: the copy with the greatest ``order`` (ties are equal copies)."""
    others = [c for c in archive.columns if c != key]
    latest = F.max_by(F.struct(*others), F.col(order))
    return archive.groupBy(key).agg(latest.alias("_r")).select(key, "_r.*")


def latest_matching(archive: DataFrame, condition: Column, key: str = "id", order: str = "archived_at") -> DataFrame:
    """``latest_copy`` where ``condition`` holds for that copy.

    If it does, the post has a matching copy.  So only the copies of posts with one
    are gathered and grouped, however large the archive is.
    """
    hits = archive.where(condition).select(key).distinct()
    return latest_copy(archive.join(hits, key, "left_semi"), key, order).where(condition)


def keyword_search(archive: DataFrame, keyword: str, within: Column | None = None) -> DataFrame:
    """Latest copies of archived posts that mention ``keyword`` as a whole token, and for which ``within`` holds."""
    found = mentions("text", keyword)
    return latest_matching(archive, found if within is None else within & found)


def time_range_filter(posts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Posts created in ``[start, end)``; each bound is optional (ISO-8601 UTC text).

    With any bound given, posts whose time is NULL or unreadable are dropped.
    """
    if start is None and end is None:
        return posts
    t = iso_instant("created_at")
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= F.lit(start.rstrip("Z")).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (t < F.lit(end.rstrip("Z")).cast("timestamp_ntz"))
    return posts.where(cond)


def select_fields(posts: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Restrict posts to the requested fields, in the request's order."""
    return posts.select(*fields)


def latest_profiles(authors: DataFrame) -> DataFrame:
    """Latest observed profile per account (greatest observed_at)."""
    return latest_copy(authors, "id", "observed_at")


def author_expansion(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Latest profiles of the distinct authors of ``posts``; unknown authors are omitted."""
    ids = posts.where(F.col("author_id").isNotNull()).select(F.col("author_id").alias("id")).distinct()
    return latest_profiles(authors).join(ids, "id", "left_semi").select("id", "username", "name", "created_at")


def _with_runs(posts: DataFrame) -> DataFrame:
    t = iso_instant("created_at")
    dated = posts.withColumn("_t", t).where(F.col("_t").isNotNull())
    return dated.withColumn("extract_date", F.explode(run_dates_of("_t")))


def extraction_windows(posts: DataFrame) -> DataFrame:
    """Every post once per run whose 48-hour window holds its creation instant.

    A post at exactly 22:00 belongs to the run whose window starts then.
    """
    runs = _with_runs(posts.select("id", "created_at"))
    return runs.select(
        "id",
        "extract_date",
        window_start("extract_date").alias("window_start"),
        window_end("extract_date").alias("window_end"),
        "_t",
    )


def assign_runs(posts: DataFrame, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Posts with their run date, hourly slice and instant, one row per (post, run).

    The two candidate runs of each post come from its own instant, so no
    calendar is joined and a range of run dates is assigned in one pass;
    ``run_dates`` keeps only those runs.
    """
    w = _with_runs(posts).withColumnRenamed("_t", "instant")
    if run_dates is not None:
        w = w.where(F.col("extract_date").isin([F.lit(d) for d in run_dates]))
    return w.withColumn("slice", hour_slice("instant", "extract_date"))


def _with_minute(runs: DataFrame) -> DataFrame:
    # Minute of the hour (0..59): the unit numbered by one task.
    return runs.withColumn("_minute", F.minute("instant"))


def _by_minute(runs: DataFrame) -> DataFrame:
    # The one shuffle of a run's posts, on (run, slice, minute); every use
    # below repeats this exact exchange, so Spark computes it once.
    return _with_minute(runs).repartition("extract_date", "slice", "_minute")


def _minute_counts(runs: DataFrame) -> DataFrame:
    return _by_minute(runs).groupBy("extract_date", "slice", "_minute").agg(F.count(F.lit(1)).alias("_n"))


def number_pages(runs: DataFrame, per_slice: bool) -> DataFrame:
    """Number posts newest first (ties by larger id) and cut them into pages.

    Posts are numbered within (run, hourly slice, minute), so even an hour
    holding a third of a run's posts is numbered by up to sixty tasks; each
    minute's rank is then offset by the posts of the later minutes of its
    chain, taken from the per-minute counts (at most 48 x 60 small rows a
    run).  ``per_slice=True`` makes each hourly slice its own chain,
    otherwise the whole run is one chain.  Adds ``rank``, ``page_no`` and
    ``n_chain``, the number of posts in the chain.
    """
    order = [F.col("instant").desc(), F.col("id").desc()]
    within = Window.partitionBy("extract_date", "slice", "_minute").orderBy(*order)
    ranked = _by_minute(runs).withColumn("_rn", F.row_number().over(within))
    chain = ["extract_date", "slice"] if per_slice else ["extract_date"]
    newest_first = [F.col("slice").desc(), F.col("_minute").desc()]
    later = Window.partitionBy(*chain).orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _minute_counts(runs).select(
        "extract_date",
        "slice",
        "_minute",
        F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*chain)).alias("n_chain"),
    )
    ranked = ranked.join(offsets, ["extract_date", "slice", "_minute"]).withColumn("rank", F.col("_rn") + F.col("_off"))
    return ranked.withColumn("page_no", ((F.col("rank") - 1) / PAGE_SIZE).cast("int") + 1).drop("_rn", "_off", "_minute")


def chains_with_posts(runs: DataFrame, per_slice: bool) -> DataFrame:
    """The chains (run, or run and slice) that hold at least one post."""
    counts = _minute_counts(runs)
    chain = ["extract_date", "slice"] if per_slice else ["extract_date"]
    return counts.select(*chain).distinct()


def _string_post(p: str = "") -> list:
    def c(name: str):
        return F.col(f"{p}{name}")

    return [
        c("author_id").cast("string").alias("author_id"),
        c("conversation_id").cast("string").alias("conversation_id"),
        c("created_at").alias("created_at"),
        c("id").cast("string").alias("id"),
        c("in_reply_to_user_id").cast("string").alias("in_reply_to_user_id"),
        c("public_metrics").alias("public_metrics"),
        c("text").alias("text"),
    ]


def pack_pages(runs: DataFrame, authors: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Nest numbered posts and their authors' latest profiles into pages.

    ``runs`` comes from :func:`number_pages`; ``page_keys`` identify a page
    (e.g. extract_date, page_no).  Each post first picks up its author's
    latest profile (a join on the author id, before any grouping), so one
    aggregation per page builds both lists.  Returns one row per page with
    ``data`` (posts newest first, ids as decimal strings), ``users``
    (distinct authors found in ``authors``, by id), ``n_posts``,
    ``newest_id``, ``oldest_id`` and ``n_chain``.
    """
    keys = list(page_keys)
    profiles = latest_profiles(authors).select(
        F.col("id").alias("_aid"),
        F.struct(F.col("id").alias("_aid"), "created_at", F.col("id").cast("string").alias("id"), "name", "username").alias("_user"),
    )
    # A lookup unique per author that grows with the data, so it is not
    # replicated for salting: adaptive execution splits the partition of a
    # heavy poster when its share of the posts makes it skewed.
    with_users = runs.join(profiles, runs["author_id"] == profiles["_aid"], "left").drop("_aid")
    pages = with_users.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("_rank"), *_string_post()))).alias("_posts"),
        F.sort_array(F.collect_set("_user")).alias("_users"),
        F.count(F.lit(1)).cast("int").alias("n_posts"),
        F.max_by("id", F.struct(F.col("instant"), F.col("id"))).alias("newest_id"),
        F.min_by("id", F.struct(F.col("instant"), F.col("id"))).alias("oldest_id"),
        F.max("n_chain").alias("n_chain"),
    )
    return pages.select(
        *keys,
        F.transform("_posts", lambda p: p.dropFields("_rank")).alias("data"),
        F.when(F.size("_users") > 0, F.transform("_users", lambda u: u.dropFields("_aid"))).alias("users"),
        "n_posts",
        "newest_id",
        "oldest_id",
        "n_chain",
    )


def archive_lateness(archive: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per creation day (UTC): archived posts, those first arriving ``late_hours`` or more after
    creation, and the greatest lateness in whole hours (rounded down).

    A post's arrival is its earliest archived row.  Its creation time comes
    from the earliest row in which that is readable; posts without one are left out.
    """
    rows = archive.select("id", "archived_at", iso_instant("created_at").alias("t"))
    readable = F.when(F.col("t").isNotNull(), F.col("archived_at"))
    first = rows.groupBy("id").agg(F.min("archived_at").alias("first_at"), F.min_by("t", readable).alias("t"))
    dated = first.where(F.col("t").isNotNull())
    late_s = F.timestamp_diff("SECOND", F.col("t"), F.col("first_at"))
    return dated.groupBy(F.to_date("t").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(late_s >= late_hours * 3600, 1)).alias("n_late"),
        F.max(F.floor(late_s / F.lit(3600))).cast("long").alias("max_late_hours"),
    )
