"""Daily engagement of one or more accounts over silver posts.

For a silver post row, let ``m`` be the number of silver rows (every copy)
written by the account in the same non-NULL conversation, or 0 when the row
itself is by that account or has no author.  Per creation day:

* ``n_tweets`` / ``n_conversation``: distinct non-NULL post / conversation ids;
* ``brand_conversation``: the sum of ``m``;
* ``reply_brand``: the sum of ``max(m, 1)`` over rows replying to the account.

These are the sizes of a left self-join of posts to the account's rows in the
same conversation, but the join is never produced: rows are first reduced to
counts per (day, conversation), which also collapses a viral conversation to
one row per day, and only those counts meet the per-conversation ``m``.
Copies of a post made by overlapping extracts count in the sums every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, weekday
from threadlens.operators.joins import salted_lookup

DAY = "created_date"


def brand_posts(posts: DataFrame, brand: str) -> DataFrame:
    """The account's own rows as (author_id, conversation_id), every copy kept."""
    return posts.where(F.col("author_id") == F.lit(brand)).select("author_id", "conversation_id")


def reply_flag(posts: DataFrame, brand: str) -> DataFrame:
    """Mark rows that reply directly to the account (NULL target gives 0)."""
    return posts.select(
        "id",
        "process_date",
        "in_reply_to_user_id",
        F.col("in_reply_to_user_id").eqNullSafe(F.lit(brand)).cast("int").alias("reply_flag"),
    )


def brand_rows_per_conversation(posts: DataFrame, brand: str) -> DataFrame:
    """``m`` per conversation: the account's rows in it (every copy); only m > 0 kept."""
    return (
        posts.where((F.col("author_id") == F.lit(brand)) & F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def conversation_flag(posts: DataFrame, brand: str) -> DataFrame:
    """Per silver row: the account's rows sharing its conversation, and whether any."""
    m = brand_rows_per_conversation(posts, brand)
    rows = posts.select("id", "process_date", "author_id", "conversation_id")
    joined = salted_lookup(rows, m, "conversation_id")
    eligible = F.col("author_id").isNotNull() & (F.col("author_id") != F.lit(brand))
    n = F.when(eligible, F.coalesce(F.col("m"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "id",
        "process_date",
        "author_id",
        "conversation_id",
        n.alias("n_brand_rows"),
        (n > 0).cast("int").alias("conversation_flag"),
    )


def brand_conversation_join(posts: DataFrame, brand: str) -> DataFrame:
    """Per conversation, the sizes behind the engagement join.

    ``n_rows`` left rows, ``n_brand_rows`` rows by the account, ``n_matched_rows``
    left rows with at least one partner and ``n_join_rows`` = the sum of
    ``max(m, 1)``: the row count of the left join.  Within one conversation
    ``m`` is constant, so one aggregation per conversation gives all four.
    """
    author = F.col("author_id")
    per_conv = posts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(author == F.lit(brand), 1)).alias("n_brand_rows"),
        F.count(F.when(author.isNotNull() & (author != F.lit(brand)), 1)).alias("n_eligible"),
    )
    m = F.when(F.col("conversation_id").isNotNull(), F.col("n_brand_rows")).otherwise(F.lit(0))
    matched = F.when(m > 0, F.col("n_eligible")).otherwise(F.lit(0))
    return per_conv.select(
        "conversation_id",
        "n_rows",
        "n_brand_rows",
        matched.alias("n_matched_rows"),
        (matched * m + (F.col("n_rows") - matched)).alias("n_join_rows"),
    )


def _conversation_counts(posts: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Row counts per (created_date, conversation_id), one set of columns per account."""
    author = F.col("author_id")
    reply = F.col("in_reply_to_user_id")
    aggs: list[Column] = [F.count(F.when(author.isNotNull(), 1)).alias("n_authored")]
    for i, account in enumerate(accounts):
        a = F.lit(account)
        by = author == a
        aggs += [
            F.count(F.when(by, 1)).alias(f"by_{i}"),
            F.count(F.when((reply == a) & author.isNotNull() & ~by, 1)).alias(f"reply_elig_{i}"),
            F.count(F.when((reply == a) & (author.isNull() | by), 1)).alias(f"reply_other_{i}"),
        ]
    return posts.groupBy(created_date("created_at").alias(DAY), "conversation_id").agg(*aggs)


def brand_rows_by_account(posts: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """``m_i`` per conversation: rows by each account (every copy); conversations with any."""
    author = F.col("author_id")
    rows = posts.where(author.isin(list(accounts)) & F.col("conversation_id").isNotNull())
    m_cols = [F.count(F.when(author == F.lit(a), 1)).alias(f"m_{i}") for i, a in enumerate(accounts)]
    return rows.groupBy("conversation_id").agg(*m_cols)


def _engagement_sums(posts: DataFrame, accounts: Sequence[str], m: DataFrame | None = None) -> DataFrame:
    """Per day: ``n_conversation`` plus ``bc_i`` / ``rb_i`` sums for each account.

    ``m`` (from :func:`brand_rows_by_account`) defaults to the accounts'
    rows within ``posts``; pass it when ``posts`` is a subset of the table.
    """
    per_conv = _conversation_counts(posts, accounts)
    if m is None:
        # A separate, filtered read: the account filter reaches the scan, so
        # only the accounts' own rows are read for m.
        m = brand_rows_by_account(posts, accounts)
    joined = per_conv.join(m, "conversation_id", "left")
    sums: list[Column] = [F.count("conversation_id").alias("n_conversation")]
    for i in range(len(accounts)):
        mi = F.coalesce(F.col(f"m_{i}"), F.lit(0))
        sums += [
            F.sum((F.col("n_authored") - F.col(f"by_{i}")) * mi).alias(f"bc_{i}"),
            F.sum(F.col(f"reply_elig_{i}") * F.greatest(mi, F.lit(1)) + F.col(f"reply_other_{i}")).alias(f"rb_{i}"),
        ]
    return joined.groupBy(DAY).agg(*sums)


def daily_distinct_posts(posts: DataFrame) -> DataFrame:
    """Distinct non-NULL post ids per creation day (NULL day is its own row)."""
    return posts.groupBy(created_date("created_at").alias(DAY)).agg(F.count_distinct("id").alias("n_tweets"))


def daily_distinct_conversations(posts: DataFrame) -> DataFrame:
    """Distinct non-NULL conversations per creation day; a thread counts on each day it is active."""
    return posts.groupBy(created_date("created_at").alias(DAY)).agg(
        F.count_distinct("conversation_id").alias("n_conversation")
    )


def daily_row_count(posts: DataFrame) -> DataFrame:
    """Rows per creation day, every copy and duplicate included."""
    return posts.groupBy(created_date("created_at").alias(DAY)).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_flag_sums(posts: DataFrame, brand: str) -> DataFrame:
    """Per creation day: ``brand_conversation`` and ``reply_brand`` (join-row sums)."""
    s = _engagement_sums(posts, [brand])
    return s.select(DAY, F.col("bc_0").alias("brand_conversation"), F.col("rb_0").alias("reply_brand"))


def _join_on_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two per-day frames; the NULL day matches itself."""
    r = right.withColumnRenamed(DAY, "_day")
    return left.join(r, left[DAY].eqNullSafe(r["_day"]), "inner").drop("_day")


def daily_engagement(posts: DataFrame, brand: str, brand_rows: DataFrame | None = None) -> DataFrame:
    """Gold table: one row per creation day with the engagement of ``brand``.

    Columns: created_date, n_tweets, n_conversation, brand_conversation,
    reply_brand, weekday.  Every silver row counts, copies included.
    ``brand_rows`` (posts holding at least the brand's rows) supplies ``m``
    when ``posts`` covers only some days of the table.
    """
    m = None if brand_rows is None else brand_rows_by_account(brand_rows, [brand])
    sums = _engagement_sums(posts, [brand], m)
    out = _join_on_day(daily_distinct_posts(posts), sums)
    return out.select(
        DAY,
        "n_tweets",
        "n_conversation",
        F.col("bc_0").alias("brand_conversation"),
        F.col("rb_0").alias("reply_brand"),
        weekday(DAY).alias("weekday"),
    )


def engagement_by_account(posts: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Daily engagement for several accounts in one pass over the posts.

    ``accounts`` are account ids as decimal strings (a configuration list of
    tracked brands).  Each account adds three counters to the one
    aggregation per (day, conversation), so the list is meant to stay small
    (tens of accounts), which keeps the aggregation in generated code.
    Returns one row per (account_id, created_date) with the columns of
    :func:`daily_engagement`; ``account_id`` is a BIGINT.
    """
    accounts = list(dict.fromkeys(accounts))
    if not accounts:
        raise ValueError("at least one account is needed")
    sums = _join_on_day(daily_distinct_posts(posts), _engagement_sums(posts, accounts))
    stack_args = ", ".join(f"CAST('{a}' AS BIGINT), bc_{i}, rb_{i}" for i, a in enumerate(accounts))
    long = sums.select(
        DAY,
        "n_tweets",
        "n_conversation",
        F.expr(f"stack({len(accounts)}, {stack_args}) AS (account_id, brand_conversation, reply_brand)"),
    )
    return long.select(
        "account_id",
        DAY,
        "n_tweets",
        "n_conversation",
        "brand_conversation",
        "reply_brand",
        weekday(DAY).alias("weekday"),
    )


def engagement_by_account_table(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily engagement for a table of accounts (column ``account``, decimal strings).

    The long-form counterpart of :func:`engagement_by_account` for account
    lists of any length: instead of one column set per account, the posts
    written by or replying to a listed account are counted per
    (day, conversation, account), and those counts meet ``m`` per
    (conversation, account).  Returns the same columns.
    """
    day = created_date("created_at").alias(DAY)
    p = posts.select(day, "conversation_id", "author_id", "in_reply_to_user_id")
    acc = accounts.select(F.col("account").cast("string").alias("a")).where(F.col("a").isNotNull()).distinct()
    per_conv = p.groupBy(DAY, "conversation_id").agg(F.count("author_id").alias("n_authored"))
    by = (
        p.join(acc, p["author_id"] == acc["a"])
        .groupBy(DAY, "conversation_id", "a")
        .agg(F.count(F.lit(1)).alias("by"))
    )
    author = F.col("author_id")
    replies = (
        p.join(acc, p["in_reply_to_user_id"] == acc["a"])
        .groupBy(DAY, "conversation_id", "a")
        .agg(
            F.count(F.when(author.isNotNull() & (author != F.col("a")), 1)).alias("reply_elig"),
            F.count(F.when(author.isNull() | (author == F.col("a")), 1)).alias("reply_other"),
        )
    )
    m = by.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id", "a").agg(F.sum("by").alias("m"))
    with_n = m.join(per_conv, "conversation_id")
    by_r = by.select(F.col(DAY).alias("_d"), F.col("conversation_id").alias("_c"), F.col("a").alias("_a"), "by")
    same = [with_n[DAY].eqNullSafe(by_r["_d"]), with_n["conversation_id"] == by_r["_c"], with_n["a"] == by_r["_a"]]
    bc = (
        with_n.join(by_r, same, "left")
        .groupBy("a", DAY)
        .agg(F.sum((F.col("n_authored") - F.coalesce(F.col("by"), F.lit(0))) * F.col("m")).alias("brand_conversation"))
    )
    rb = (
        replies.join(m, ["conversation_id", "a"], "left")
        .groupBy("a", DAY)
        .agg(
            F.sum(F.col("reply_elig") * F.greatest(F.coalesce(F.col("m"), F.lit(0)), F.lit(1)) + F.col("reply_other")).alias(
                "reply_brand"
            )
        )
    )
    days = _join_on_day(daily_distinct_posts(posts), per_conv.groupBy(DAY).agg(F.count("conversation_id").alias("n_conversation")))
    # Every account gets a row for every day with posts.  The days are a
    # calendar (one value per day, bounded by the date range, not by the
    # data), so they are listed once and attached to each account.
    day_list = [r[0] for r in days.select(DAY).collect()]
    calendar = F.array(*[F.lit(d).cast("date") for d in day_list]) if day_list else F.array().cast("array<date>")
    grid = acc.select("a", F.explode(calendar).alias(DAY))
    grid = _join_on_day(grid, days)
    keys = [grid["a"] == bc["a"], grid[DAY].eqNullSafe(bc[DAY])]
    out = grid.join(bc, keys, "left").select(grid["a"], grid[DAY], "n_tweets", "n_conversation", "brand_conversation")
    keys = [out["a"] == rb["a"], out[DAY].eqNullSafe(rb[DAY])]
    out = out.join(rb, keys, "left").select(out["a"], out[DAY], "n_tweets", "n_conversation", "brand_conversation", "reply_brand")
    return out.select(
        F.col("a").cast("long").alias("account_id"),
        DAY,
        "n_tweets",
        "n_conversation",
        F.coalesce("brand_conversation", F.lit(0)).cast("long").alias("brand_conversation"),
        F.coalesce("reply_brand", F.lit(0)).cast("long").alias("reply_brand"),
        weekday(DAY).alias("weekday"),
    )


def daily_engagement_dedup(posts: DataFrame, brand: str) -> DataFrame:
    """Daily engagement counting posts, not join rows.

    Each post id is taken once, from its copies with the greatest
    process_date (largest non-NULL value per column among those).  A post
    counts in ``brand_conversation_posts`` when its author is set and is not
    the account and its conversation holds at least one post by the account.
    """
    cols = ["author_id", "conversation_id", "created_at", "in_reply_to_user_id"]
    latest = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[F.max(F.struct("process_date", c)).getField(c).alias(c) for c in cols]
    )
    author = F.col("author_id")
    per_conv = latest.groupBy(created_date("created_at").alias(DAY), "conversation_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(author.isNotNull() & (author != F.lit(brand)), 1)).alias("n_eligible"),
        F.count(F.when(author == F.lit(brand), 1)).alias("n_by_brand"),
        F.count(F.when(F.col("in_reply_to_user_id") == F.lit(brand), 1)).alias("n_replies"),
    )
    brand_convs = (
        per_conv.where(F.col("conversation_id").isNotNull() & (F.col("n_by_brand") > 0))
        .select("conversation_id")
        .distinct()
        .withColumn("has_brand", F.lit(True))
    )
    joined = per_conv.join(brand_convs, "conversation_id", "left")
    out = joined.groupBy(DAY).agg(
        F.sum("n_posts").alias("n_posts"),
        F.count("conversation_id").alias("n_conversation"),
        F.sum(F.when(F.col("has_brand"), F.col("n_eligible")).otherwise(F.lit(0))).alias("brand_conversation_posts"),
        F.sum("n_replies").alias("reply_brand_posts"),
    )
    return out.select(
        DAY,
        "n_posts",
        "n_conversation",
        "brand_conversation_posts",
        "reply_brand_posts",
        weekday(DAY).alias("weekday"),
    )


def engagement_calendar(gold: DataFrame) -> DataFrame:
    """Gold on a gap-free calendar from its first to its last dated row; gaps are zeros.

    Each dated gold row also emits the missing days up to the next dated
    row, so gold is read once.  The ordering window runs over the daily
    rows of gold, one per calendar day, which stays small.
    """
    dated = gold.where(F.col(DAY).isNotNull())
    nxt = F.lead(DAY).over(Window.orderBy(DAY))
    spans = dated.withColumn("_next", nxt)
    gap_end = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(DAY))
    days = spans.select("*", F.explode(F.sequence(F.col(DAY), F.greatest(gap_end, F.col(DAY)))).alias("_d"))
    counts = ["n_tweets", "n_conversation", "brand_conversation", "reply_brand"]
    same = F.col("_d") == F.col(DAY)
    return days.select(
        F.col("_d").alias(DAY),
        *[F.when(same, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in counts],
        weekday("_d").alias("weekday"),
    )


def rolling_7day(gold: DataFrame) -> DataFrame:
    """Seven-day trailing sums of the gold figures, one row per dated gold row.

    Each gold row is spread to the seven days it contributes to and summed
    there; a day is kept when its own row contributed (offset 0), so gold
    is read once and no window needs the whole calendar in one partition.
    """
    dated = gold.where(F.col(DAY).isNotNull())
    spread = dated.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"), DAY, "n_tweets", "brand_conversation", "reply_brand"
    ).select(
        F.date_add(DAY, F.col("offset")).alias(DAY), "offset", "n_tweets", "brand_conversation", "reply_brand"
    )
    sums = spread.groupBy(DAY).agg(
        F.sum("n_tweets").alias("tweets_7d"),
        F.sum("brand_conversation").alias("brand_conversation_7d"),
        F.sum("reply_brand").alias("reply_brand_7d"),
        F.count(F.lit(1)).cast("int").alias("n_days_present"),
        F.max((F.col("offset") == 0).cast("int")).alias("_own"),
    )
    return sums.where(F.col("_own") == 1).select(DAY, "tweets_7d", "brand_conversation_7d", "reply_brand_7d", "n_days_present")


def weekday_profile(gold: DataFrame) -> DataFrame:
    """Average daily volume and replies to the account per weekday present in gold."""
    return (
        gold.where(F.col(DAY).isNotNull())
        .groupBy("weekday")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("n_tweets").cast("double").alias("avg_tweets"),
            F.avg("reply_brand").cast("double").alias("avg_reply_brand"),
        )
    )
