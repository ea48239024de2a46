"""Persistent state tables maintained by merging batches: posts and profiles.

Merging the same batch again changes nothing.  The post table is merged run date by
run date and writes only these; a merge of profiles writes a new version of that table, so
readers of the current version are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.profiles import upsert_profiles
from threadlens.schemas import METRICS
from threadlens.sources.lake import replace_partitions

POST_TEXT = ["author_id", "conversation_id", "created_at", "in_reply_to_user_id", "text"]


def compact_by_date(posts: DataFrame) -> DataFrame:
    """One row per (id, process_date): largest non-NULL value per column, and the copy count."""
    return (
        posts.where(F.col("id").isNotNull())
        .groupBy("id", "process_date")
        .agg(*[F.max(c).alias(c) for c in POST_TEXT + METRICS], F.count(F.lit(1)).alias("n_copies"))
    )


def merge_posts(posts: DataFrame, root: str) -> None:
    """Merge silver rows into the post table at ``root``, each run date on its own.

    The table keeps one row per post and run date, in a folder for each date.  Merging
    a date writes that folder alone, whatever the size of the table, and merging it again replaces it.
    """
    replace_partitions(compact_by_date(posts), root, "process_date")


def current_posts(state: DataFrame) -> DataFrame:
    """Current row per post: values of its latest date, first/last seen, copies.

    A post is seen on a few dates only, so few rows meet for each.
    """
    latest = F.max(F.struct("process_date", *POST_TEXT, *METRICS)).alias("latest")
    posts = state.groupBy("id").agg(latest, F.min("process_date").alias("first_seen"), F.sum("n_copies").alias("n_copies"))
    values = [F.col(f"latest.{c}").alias(c) for c in ["author_id", "conversation_id", "created_at", "in_reply_to_user_id", *METRICS, "text"]]
    return posts.select("id", *values, "first_seen", F.col("latest.process_date").alias("last_seen"), "n_copies")


def upsert_profile_table(spark: SparkSession, observations: DataFrame, current_path: str | None, out_path: str) -> None:
    """Merge observations into the profile table at ``current_path`` (None: empty).

    The merged table is written as a new version at ``out_path``; readers
    of the current version are never disturbed, and merging the same
    observations again gives the same table.
    """
    current = spark.read.parquet(current_path) if current_path else None
    upsert_profiles(current, observations).write.mode("overwrite").parquet(out_path)
