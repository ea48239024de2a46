"""Silver -> gold: the daily engagement table and its incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.dates import created_date
from threadlens.operators.engagement import DAY, daily_engagement
from threadlens.schemas import GOLD
from threadlens.session import cut_lineage
from threadlens.sources.lake import read_table, replace_table

REFRESH = "refresh"
REFRESHED_GOLD = T.StructType([*GOLD.fields, T.StructField(REFRESH, T.IntegerType())])


def build_gold(posts: DataFrame, brand: str, gold_path: str, single_file: bool = True) -> None:
    """Recompute gold from all silver posts and replace the gold table (JSON Lines).

    Gold has one row per creation day, so a single output file is cheap.
    """
    replace_table(daily_engagement(posts, brand), gold_path, fmt="json", single_file=single_file)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Read gold back with its declared types (the JSON writer omits NULL fields)."""
    return read_table(spark, gold_path, GOLD, fmt="json")


def write_gold_by_day(gold: DataFrame, gold_root: str) -> None:
    """Start a gold table that can be refreshed day by day.

    Every row carries the number of its refresh, and of each day the newest row
    counts.  A refresh only adds one file, so readers see either all of it or
    nothing, and never miss a day.
    """
    gold.withColumn(REFRESH, F.lit(0)).write.mode("overwrite").json(gold_root)


def affected_days(all_posts: DataFrame, new_posts: DataFrame, brand: str) -> DataFrame:
    """Creation days whose gold row can change when ``new_posts`` are added.

    Those are the days of the new rows, plus every day with rows in a
    conversation where the brand posted anew (its ``m`` changes there).
    """
    new_days = new_posts.select(created_date("created_at").alias(DAY))
    touched = (
        new_posts.where((F.col("author_id") == F.lit(brand)) & F.col("conversation_id").isNotNull())
        .select("conversation_id")
        .distinct()
    )
    # Only rows of touched conversations are kept, before any grouping.
    conv_days = all_posts.join(touched, "conversation_id", "left_semi").select(created_date("created_at").alias(DAY))
    return new_days.unionByName(conv_days).distinct()


def refresh_gold(spark: SparkSession, all_posts: DataFrame, new_posts: DataFrame, brand: str, gold_root: str) -> DataFrame:
    """Bring day-partitioned gold up to date after ``new_posts`` joined ``all_posts``.

    Only affected days are recomputed (``m`` still counts the brand's rows of
    the whole table), and of those only the days whose values changed are
    written.  Returns these rows.
    """
    days = affected_days(all_posts, new_posts, brand)
    dated = all_posts.withColumn(DAY, created_date("created_at"))
    days = F.broadcast(days)  # one row per calendar day
    scoped = dated.join(days, dated[DAY].eqNullSafe(days[DAY]), "left_semi").drop(DAY)
    fresh = daily_engagement(scoped, brand, brand_rows=all_posts)
    old = read_gold_by_day(spark, gold_root)
    # Kept in the shared checkpoint folder: the caller reads it after gold has changed.
    changed = cut_lineage(fresh.join(old, [fresh[c].eqNullSafe(old[c]) for c in GOLD.names], "left_anti"))
    latest = read_table(spark, gold_root, REFRESHED_GOLD, fmt="json").agg(F.max(REFRESH)).first()[0]
    if not changed.isEmpty():
        # One row per calendar day, in one file.
        changed.withColumn(REFRESH, F.lit((latest or 0) + 1)).coalesce(1).write.mode("append").json(gold_root)
    return changed


def read_gold_by_day(spark: SparkSession, gold_root: str) -> DataFrame:
    """The newest row of each day of a gold table written by :func:`write_gold_by_day`."""
    rows = read_table(spark, gold_root, REFRESHED_GOLD, fmt="json")
    newest = rows.groupBy(DAY).agg(F.max_by(F.struct(*[c for c in GOLD.names if c != DAY]), F.col(REFRESH)).alias("_g"))
    return newest.select(DAY, "_g.*").select(*GOLD.names)
