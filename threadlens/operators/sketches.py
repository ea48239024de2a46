"""Approximate and sampled summaries for cheap dashboards over large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date

DAY = "created_date"
# HLL sketch size (log2 of slots): about 0.8% relative standard error, and
# exact for small counts, which the sketch keeps as a list of hashes.
HLL_LG_K = 14


def approx_distinct_per_day(posts: DataFrame, column: str, alias: str, where=None) -> DataFrame:
    """Distinct non-NULL values of ``column`` per creation day, from mergeable HLL sketches."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return posts.groupBy(created_date("created_at").alias(DAY)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)), F.lit(0)).cast("long").alias(alias)
    )


def daily_conversations_approx(posts: DataFrame) -> DataFrame:
    """Approximate distinct active conversations per creation day."""
    return approx_distinct_per_day(posts, "conversation_id", "n_conversation_approx")


def daily_unique_authors_approx(posts: DataFrame, brand: str) -> DataFrame:
    """Approximate distinct authors other than ``brand`` per creation day."""
    return approx_distinct_per_day(posts, "author_id", "n_authors_approx", F.col("author_id") != F.lit(brand))


def heavy_authors(posts: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` accounts with most rows, with estimated row counts, in one pass.

    Each task keeps a frequent-items sketch of at most ``tracked`` accounts,
    however many there are, and the sketches are merged.  With 10,000 of them an
    estimate exceeds the true count by less than 0.03 per cent of all rows.
    """
    rows = posts.where(F.col("author_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(author_id, {k}, {tracked})").alias("_t")).select(F.inline("_t"))
    # At most k rows are ranked here.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), "item"))
    return top.select(rank.cast("int").alias("rank"), F.col("item").alias("author_id"), F.col("count").alias("n_rows_est"))


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of distinct posts with a valid creation day.

    A post is kept when a seeded 64-bit hash of its id falls below
    ``fraction``, so each post is kept independently, the same seed gives
    the same sample at any scale, and no group is ever collected.  Returns
    id, created_date and the text of the copy with the greatest process_date.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 52)) / F.lit(float(1 << 52)))
    kept = posts.where(F.col("id").isNotNull() & (u < F.lit(fraction)))
    per_id = kept.groupBy("id").agg(
        F.min(created_date("created_at")).alias(DAY), F.max(F.struct("process_date", "text")).getField("text").alias("text")
    )
    return per_id.where(F.col(DAY).isNotNull())
