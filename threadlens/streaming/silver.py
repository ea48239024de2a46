"""Running per-day counts over silver partitions as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.dates import created_date
from threadlens.schemas import SILVER_POST


def _snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_daily_counts(
    spark: SparkSession, silver_root: str, out_root: str, checkpoint_root: str, max_files: int | None = None
) -> list[StreamingQuery]:
    """Two streams over the silver post table: rows per day, distinct posts per day.

    No day is ever closed (late copies keep arriving), so both keep their
    per-day state; the distinct count keeps one (day, id) entry per post.
    Each writes a complete per-day snapshot after every batch.
    """
    reader = spark.readStream.schema(SILVER_POST)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(silver_root).select(created_date("created_at").alias("created_date"), "id")
    per_day = rows.groupBy("created_date").agg(F.count(F.lit(1)).alias("n_rows"))
    posts = rows.where(F.col("id").isNotNull()).dropDuplicates(["created_date", "id"]).groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_tweets")
    )
    queries = []
    for name, df in (("rows", per_day), ("posts", posts)):
        queries.append(
            df.writeStream.outputMode("complete")
            .foreachBatch(_snapshot(f"{out_root}/{name}"))
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def read_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Join the two snapshots into (created_date, n_rows, n_tweets)."""
    rows = spark.read.parquet(f"{out_root}/rows")
    posts = spark.read.parquet(f"{out_root}/posts").withColumnRenamed("created_date", "_d")
    out = rows.join(posts, rows.created_date.eqNullSafe(posts._d), "left")
    return out.select("created_date", "n_rows", F.coalesce("n_tweets", F.lit(0)).cast("long").alias("n_tweets"))
