"""How the audience behaves over time: spikes of mentions, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, hour_of, iso_instant
from threadlens.functions.text import mentions

WEEK_HOURS = 168


def mention_spikes(posts: DataFrame, keyword: str, hours: int = WEEK_HOURS, deviations: float = 3.0) -> DataFrame:
    """Hours whose distinct mentions exceed the level of the ``hours`` before by ``deviations``.

    The level is the mean of those hours, silent ones counting as 0, and the
    spread their population standard deviation.  An hour with fewer hours
    between it and the first mention is never a spike.  Each spike names the
    conversation with most distinct mentions.
    """
    found = posts.where(mentions("text", keyword)).select(
        "id", "conversation_id", hour_of(iso_instant("created_at")).alias("hour")
    ).where(F.col("hour").isNotNull())
    hourly = found.groupBy("hour").agg(F.count_distinct("id").alias("n_posts"))
    # From here on one row per hour, so a window over all of them stays small.
    day = F.unix_date(F.to_date("hour"))
    hourly = hourly.withColumn("_h", (day * 24 + F.hour("hour")).cast("long")).withColumn("_n", F.col("n_posts").cast("double"))
    series = Window.orderBy("_h")
    before = series.rangeBetween(-hours, -1)
    total = F.coalesce(F.sum("_n").over(before), F.lit(0.0))
    squares = F.coalesce(F.sum(F.col("_n") * F.col("_n")).over(before), F.lit(0.0))
    first = F.min("_h").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = hourly.select("hour", "n_posts", "_n", total.alias("_s"), squares.alias("_q"), (F.col("_h") - first).alias("_age"))
    # n > mean + k * deviation, times the number of hours: whole numbers, so ties are exact.
    excess = F.col("_n") * hours - F.col("_s")
    spread = F.sqrt(F.greatest(F.col("_q") * hours - F.col("_s") * F.col("_s"), F.lit(0.0)))
    spikes = levels.where((F.col("_age") >= hours) & (excess > spread * deviations)).select(
        "hour", "n_posts", (F.col("_s") / hours).alias("expected")
    )
    threads = found.where(F.col("conversation_id").isNotNull()).join(spikes.select("hour"), "hour", "left_semi")
    sizes = threads.groupBy("hour", "conversation_id").agg(F.count_distinct("id").alias("n"))
    top = sizes.groupBy("hour").agg(F.min(F.struct((-F.col("n")).alias("n"), "conversation_id")).alias("_top"))
    return spikes.join(top, "hour", "left").select(
        "hour",
        "n_posts",
        "expected",
        F.col("_top.conversation_id").alias("top_conversation_id"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).cast("long").alias("n_top"),
    )


def author_retention(posts: DataFrame, brand: str) -> DataFrame:
    """Weekly cohorts of accounts by their first reply to ``brand``, and how many reply again later.

    Weeks are named by their Monday.  Every cohort has one row per week up to
    the last week in which anyone replied, silent weeks included.
    """
    author = F.col("author_id")
    replies = posts.where((F.col("in_reply_to_user_id") == F.lit(brand)) & author.isNotNull() & (author != F.lit(brand)))
    weekly = replies.select("author_id", F.trunc(created_date("created_at"), "week").alias("week")).where(F.col("week").isNotNull())
    # An account has at most one entry per week, however much it posts.
    weeks = weekly.groupBy("author_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    # One row per cohort: the windows and maps below hold weeks, not accounts.
    cohorts = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n_active"))).alias("by_week"), F.max("week").alias("_last")
    )
    cohorts = cohorts.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    grid = cohorts.select(
        "cohort_week", "by_week", F.posexplode(F.sequence("cohort_week", "_last", F.expr("INTERVAL 7 DAYS"))).alias("weeks_later", "week")
    )
    return grid.select(
        "cohort_week",
        "weeks_later",
        F.try_element_at("by_week", F.col("cohort_week")).alias("n_authors"),
        F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)).cast("long").alias("n_active"),
    )
