"""Conversation and author analytics over silver posts.

Every function takes silver post rows (copies included) and returns a small
report.  Distinct counts are computed from pre-aggregated keys so that a
viral conversation or a heavy poster is collapsed map-side before any
shuffle, and top-k lists are ranked in two passes (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, hour_of, iso_instant
from threadlens.functions.text import mention_form_patterns, mentions
from threadlens.operators.ranking import top_k, top_k_per_group

DAY = "created_date"
BRAND_KEY = "struct<_t:timestamp_ntz,n:decimal(20,0),id:string>"


def top_conversations_daily(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` conversations with most distinct posts on each creation day."""
    valid = posts.select(created_date("created_at").alias(DAY), "conversation_id", "id").where(
        F.col(DAY).isNotNull() & F.col("conversation_id").isNotNull() & F.col("id").isNotNull()
    )
    counts = valid.groupBy(DAY, "conversation_id").agg(F.count_distinct("id").alias("n_posts"))
    order = [F.col("n_posts").desc(), F.col("conversation_id").asc()]
    top = top_k_per_group(counts, [DAY], order, k, spread_by=["conversation_id"])
    return top.select(DAY, "rank", "conversation_id", "n_posts")


def _replies_to(posts: DataFrame, brand: str) -> DataFrame:
    author = F.col("author_id")
    return posts.where(
        (F.col("in_reply_to_user_id") == F.lit(brand)) & F.col("id").isNotNull() & author.isNotNull() & (author != F.lit(brand))
    )


def top_repliers(posts: DataFrame, brand: str, k: int = 20) -> DataFrame:
    """Accounts with most distinct reply posts to ``brand``, with their active days."""
    replies = _replies_to(posts, brand).select("author_id", "id", created_date("created_at").alias(DAY))
    per_author = replies.groupBy("author_id").agg(
        F.count_distinct("id").alias("n_replies"), F.count_distinct(DAY).alias("n_days")
    )
    top = top_k(per_author, [F.col("n_replies").desc(), F.col("author_id").asc()], k)
    return top.select("rank", "author_id", "n_replies", "n_days")


def conversation_summary(posts: DataFrame, brand: str) -> DataFrame:
    """One profile row per conversation: size, participants, time span, brand part."""
    p = posts.where(F.col("conversation_id").isNotNull()).select(
        "conversation_id", "id", "author_id", "in_reply_to_user_id", iso_instant("created_at").alias("_t")
    )
    per_post = (
        p.where(F.col("id").isNotNull())
        .groupBy("conversation_id", "id")
        .agg(
            F.max((F.col("author_id") == F.lit(brand)).cast("int")).alias("_b"),
            F.max((F.col("in_reply_to_user_id") == F.lit(brand)).cast("int")).alias("_r"),
        )
        .groupBy("conversation_id")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("n_brand_posts"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_replies_to_brand"),
        )
    )
    per_conv = p.groupBy("conversation_id").agg(
        F.min("_t").alias("first_at"), F.max("_t").alias("last_at"), F.count_distinct("author_id").alias("n_authors")
    )
    out = per_conv.join(per_post, "conversation_id", "left")
    return out.select(
        "conversation_id",
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        "n_authors",
        "first_at",
        "last_at",
        F.coalesce("n_brand_posts", F.lit(0)).alias("n_brand_posts"),
        F.coalesce("n_replies_to_brand", F.lit(0)).alias("n_replies_to_brand"),
        (F.coalesce("n_brand_posts", F.lit(0)) > 0).alias("brand_involved"),
    )


def author_activity_daily(posts: DataFrame, brand: str) -> DataFrame:
    """Per (creation day, author): distinct posts, conversations and replies to ``brand``."""
    p = posts.select(created_date("created_at").alias(DAY), "author_id", "id", "conversation_id", "in_reply_to_user_id").where(
        F.col("author_id").isNotNull() & F.col(DAY).isNotNull()
    )
    keys = [DAY, "author_id"]
    per_post = (
        p.where(F.col("id").isNotNull())
        .groupBy(*keys, "id")
        .agg(F.max((F.col("in_reply_to_user_id") == F.lit(brand)).cast("int")).alias("_r"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_posts"), F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_replies_to_brand"))
    )
    convs = p.groupBy(*keys).agg(F.count_distinct("conversation_id").alias("n_conversations"))
    out = convs.join(per_post, keys, "left")
    return out.select(
        *keys,
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        "n_conversations",
        F.coalesce("n_replies_to_brand", F.lit(0)).alias("n_replies_to_brand"),
    )


def daily_unique_authors(posts: DataFrame, brand: str) -> DataFrame:
    """Per creation day: distinct authors other than ``brand``, and those replying to it."""
    author = F.col("author_id")
    per_author = (
        posts.where(author.isNotNull() & (author != F.lit(brand)))
        .groupBy(created_date("created_at").alias(DAY), "author_id")
        .agg(F.max((F.col("in_reply_to_user_id") == F.lit(brand)).cast("int")).alias("_r"))
    )
    counted = per_author.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("n_authors"), F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_brand_repliers")
    )
    days = posts.select(created_date("created_at").alias(DAY)).distinct()
    out = days.join(counted, days[DAY].eqNullSafe(counted[DAY]), "left").drop(counted[DAY])
    return out.select(DAY, F.coalesce("n_authors", F.lit(0)).alias("n_authors"), F.coalesce("n_brand_repliers", F.lit(0)).alias("n_brand_repliers"))


def mention_form_counts(posts: DataFrame, keyword: str) -> DataFrame:
    """Distinct posts writing the keyword as a handle, a hashtag or plain text."""
    patterns = mention_form_patterns(keyword)
    low = F.lower(F.col("text"))
    flags = posts.where(F.col("id").isNotNull()).select(
        "id", *[F.coalesce(low.rlike(p), F.lit(False)).cast("int").alias(f) for f, p in patterns.items()]
    )
    per_post = flags.groupBy("id").agg(*[F.max(f).alias(f) for f in patterns])
    totals = per_post.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in patterns])
    stack = ", ".join(f"'{f}', `{f}`" for f in patterns)
    return totals.select(F.expr(f"stack({len(patterns)}, {stack}) AS (form, n_posts)"))


def hourly_mentions(posts: DataFrame, keyword: str) -> DataFrame:
    """Per hour (UTC): distinct posts and authors mentioning the keyword."""
    t = iso_instant("created_at")
    m = posts.where(mentions("text", keyword)).select(hour_of(t).alias("hour"), "id", "author_id").where(
        F.col("hour").isNotNull()
    )
    return m.groupBy("hour").agg(F.count_distinct("id").alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))


def late_posts(posts: DataFrame) -> DataFrame:
    """Posts first captured more than one day after their creation day."""
    per_id = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(created_date("created_at")).alias(DAY), F.min("process_date").alias("first_process_date")
    )
    late = per_id.where(F.col(DAY).isNotNull() & (F.datediff("first_process_date", DAY) > 1))
    return late.select("id", DAY, "first_process_date", F.datediff("first_process_date", DAY).cast("int").alias("days_late"))


def metric_growth(posts: DataFrame) -> DataFrame:
    """Likes and retweets of each post at its first and last capture, and the like gain."""
    per_date = (
        posts.where(F.col("id").isNotNull())
        .groupBy("id", "process_date")
        .agg(F.max("like_count").alias("_like"), F.max("retweet_count").alias("_rt"))
    )
    first = F.min(F.struct("process_date", "_like", "_rt"))
    last = F.max(F.struct("process_date", "_like", "_rt"))
    per_id = per_date.groupBy("id").agg(first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return per_id.select(
        "id",
        F.col("_f.process_date").alias("first_seen"),
        F.col("_l.process_date").alias("last_seen"),
        F.col("_f._like").alias("like_first"),
        F.col("_l._like").alias("like_last"),
        F.col("_f._rt").alias("retweet_first"),
        F.col("_l._rt").alias("retweet_last"),
        (F.col("_l._like") - F.col("_f._like")).alias("like_gain"),
    )


def extract_overlap_audit(posts: DataFrame) -> DataFrame:
    """Per run date: rows, distinct ids, ids shared with the previous run, duplicate rows."""
    # A row's digest stands for it, so no text is shuffled.
    rows = posts.select("id", "process_date", F.sha2(F.to_json(F.struct(*posts.columns)), 256).alias("_row"))
    per_id = rows.groupBy("id", "process_date").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("_row").alias("_distinct"))
    previous = F.lag("process_date").over(Window.partitionBy("id").orderBy("process_date"))
    known = F.col("id").isNotNull()
    return (
        per_id.withColumn("_shared", known & (previous == F.date_sub("process_date", 1)))
        .groupBy("process_date")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count_if(known).alias("n_ids"),
            F.count_if("_shared").alias("n_shared_prev"),
            F.sum(F.col("_n") - F.col("_distinct")).alias("n_duplicate_rows"),
        )
    )


def brand_response_times(posts: DataFrame, brand: str) -> DataFrame:
    """For each reply to ``brand``, the brand's next post in that conversation.

    An as-of join without a per-conversation sort of the whole thread: the
    replies and the brand's posts are bucketed by hour, matched within
    (conversation, hour), and a reply with no later brand post in its own
    hour falls back to the first brand post of the next hour that has one,
    found on per-hour summaries (at most one row per conversation-hour).
    """
    author = F.col("author_id")
    base = posts.select(
        "id", "conversation_id", "author_id", "in_reply_to_user_id", iso_instant("created_at").alias("_t")
    ).where(F.col("_t").isNotNull() & F.col("conversation_id").isNotNull() & F.col("id").isNotNull())
    replies = (
        base.where((F.col("in_reply_to_user_id") == F.lit(brand)) & author.isNotNull() & (author != F.lit(brand)))
        .groupBy("id")
        .agg(F.min(F.struct("_t", "conversation_id")).alias("_m"))
        .select("id", F.col("_m.conversation_id").alias("conversation_id"), F.col("_m._t").alias("_t"))
    )
    brand_posts = base.where(author == F.lit(brand)).select("id", "conversation_id", "_t").distinct()
    # A brand post as (instant, numeric id, id): ordering it picks the earliest, then the smaller id.
    brand_key = F.struct(F.col("_t"), F.col("id").try_cast("decimal(20,0)").alias("n"), F.col("id"))
    hour = hour_of(F.col("_t"))
    events = replies.select(
        "conversation_id", hour.alias("_h"), "_t", F.lit(1).alias("_kind"), "id", F.lit(None).cast(BRAND_KEY).alias("_b")
    ).unionByName(
        brand_posts.select("conversation_id", hour.alias("_h"), "_t", F.lit(0).alias("_kind"), "id", brand_key.alias("_b"))
    )
    # Newest first, so a running last value suffices; at equal times the
    # brand's posts stand before the replies, the smallest id last.
    within = Window.partitionBy("conversation_id", "_h").orderBy(
        F.desc("_t"), "_kind", F.desc(F.col("id").try_cast("decimal(20,0)")), F.desc("id")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_next", F.last("_b", ignorenulls=True).over(within)).where(F.col("_kind") == 1)

    # Per (conversation, hour): the first brand post in that hour, for the fallback.
    firsts = brand_posts.groupBy("conversation_id", hour.alias("_h")).agg(
        F.min(brand_key).alias("_first")
    )
    reply_hours = replies.select("conversation_id", hour.alias("_h")).distinct().withColumn("_first", F.lit(None).cast(firsts.schema["_first"].dataType))
    hours = firsts.unionByName(reply_hours)
    later = Window.partitionBy("conversation_id").orderBy(F.desc("_h")).rowsBetween(Window.unboundedPreceding, -1)
    fallback = hours.groupBy("conversation_id", "_h").agg(F.min("_first").alias("_first")).withColumn(
        "_after", F.last("_first", ignorenulls=True).over(later)
    ).select("conversation_id", "_h", "_after")

    out = matched.join(fallback, ["conversation_id", "_h"], "left").withColumn("_brand", F.coalesce("_next", "_after"))
    return out.select(
        "id",
        "conversation_id",
        F.col("_t").alias("reply_at"),
        F.col("_brand.id").alias("brand_post_id"),
        F.timestamp_diff("SECOND", F.col("_t"), F.col("_brand._t")).alias("response_seconds"),
    )


def brand_reply_coverage(posts: DataFrame, brand: str, within_hours: int = 24) -> DataFrame:
    """Per day of the reply: replies to ``brand`` and how many it answered in time.

    A reply counts as answered when the brand posted in the same
    conversation at or after it (see :func:`brand_response_times`) within
    ``within_hours``.  Also gives the median response time of the answered
    ones, in seconds (an approximate percentile).
    """
    times = brand_response_times(posts, brand)
    limit = within_hours * 3600
    answered = F.col("response_seconds").isNotNull() & (F.col("response_seconds") <= F.lit(limit))
    return times.groupBy(F.to_date("reply_at").alias(DAY)).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(answered, 1)).alias("n_answered"),
        F.percentile_approx(F.when(answered, F.col("response_seconds")), 0.5, 10000).alias("median_response_seconds"),
    )


def brand_activity_daily(posts: DataFrame, brand: str) -> DataFrame:
    """Per creation day, the brand's own activity.

    Distinct posts by the brand, distinct replies it made to other accounts,
    distinct conversations it posted in and distinct accounts it replied to.
    Only the brand's rows are read (the author filter reaches the scan).
    """
    own = posts.where(F.col("author_id") == F.lit(brand)).select(
        created_date("created_at").alias(DAY), "id", "conversation_id", "in_reply_to_user_id"
    )
    to_others = F.col("in_reply_to_user_id").isNotNull() & (F.col("in_reply_to_user_id") != F.lit(brand))
    return own.groupBy(DAY).agg(
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct(F.when(to_others, F.col("id"))).alias("n_replies"),
        F.count_distinct("conversation_id").alias("n_conversations"),
        F.count_distinct(F.when(to_others, F.col("in_reply_to_user_id"))).alias("n_accounts_replied"),
    )
