"""Streams over the post archive as rows arrive (in archived_at order)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.dates import hour_of, iso_instant
from threadlens.functions.text import mentions

LATE_AFTER = "48 hours"
COPIES_WITHIN = "49 hours"


def land_archive(archive: DataFrame, root: str) -> None:
    """Append archive rows to a landing folder partitioned by arrival day."""
    archive.withColumn("arrival_date", F.to_date("archived_at")).write.mode("append").partitionBy("arrival_date").parquet(root)


def _landed(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("arrival_date", T.DateType())])


def _archive_stream(spark: SparkSession, root: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(_landed(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(root)


def start_mention_counts(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    keyword: str,
    out_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Follow mentions of the keyword, late arrivals dropped; ``read_mention_counts`` counts them.

    A row counts when it mentions the keyword, its creation time is an
    instant and it arrived less than 48 hours after it.  The stream lists each
    post once for its hour.  Copies can only arrive in the 49 hours after the hour began, so
    the state forgets a post so long after its arrival; arrival times alone move the
    watermark, whatever dates posts carry.
    """
    t = iso_instant("created_at")
    rows = _archive_stream(spark, landing_root, schema, max_files)
    counted = rows.where(mentions("text", keyword) & t.isNotNull() & (F.col("archived_at") < t + F.expr(f"INTERVAL {LATE_AFTER}")))
    timed = counted.select("id", hour_of(t).alias("hour"), F.col("archived_at").cast("timestamp").alias("_arrived"))
    listed = timed.withWatermark("_arrived", COPIES_WITHIN).dropDuplicatesWithinWatermark(["id", "hour"]).select("id", "hour")
    return (
        listed.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_mention_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Distinct posts per hour so far.

    A post dated in the future may be listed more than once, as its copies
    can lie far apart; so ids are counted, not rows.
    """
    return spark.read.schema("id long, hour timestamp_ntz").parquet(out_path).groupBy("hour").agg(F.count_distinct("id").alias("n_posts"))


DEDUP_COLUMNS = ["id", "author_id", "conversation_id", "created_at", "text", "archived_at"]


def start_archive_dedup(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    out_root: str,
    checkpoint: str,
    max_files: int | None = None,
    columns: Sequence[str] = DEDUP_COLUMNS,
    clock_root: str | None = None,
) -> StreamingQuery:
    """Emit each post once, from its earliest archived row, as the archive streams in.

    The query's state holds, per post id, its earliest arrival and the times
    of the first and last batch that saw it; a post is new when these are the
    same.  The rows of new posts are then read from the landed files that the
    batch covers.  Batches follow arrival order, so an id's first batch
    holds its earliest row.  Each batch has a folder of its own, which a batch
    that is run again after a stop replaces.  ``clock_root`` gets a row for each batch that says how far
    arrivals have come, copies included, for streams that wait for a time to pass.
    """
    rows = _archive_stream(spark, landing_root, schema, max_files)
    # One instant per batch, the same when the batch is run again.
    timed = rows.select("id", "archived_at", F.current_timestamp().alias("_batch"), F.col("_metadata.file_modification_time").alias("_landed"))
    seen = timed.groupBy("id").agg(
        F.min("archived_at").alias("archived_at"),
        F.min("_batch").alias("_first"),
        F.max("_batch").alias("_last"),
        F.max("_landed").alias("_landed"),
        F.max("archived_at").alias("_latest"),
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("id", "archived_at", "_landed", "_latest", (F.col("_first") == F.col("_last")).alias("_new")).persist()
        try:
            new = batch.where("_new").select("id", "archived_at")
            days = [r[0] for r in new.select(F.to_date("archived_at")).distinct().collect()]
            since, until, latest = batch.agg(F.min("_landed"), F.max("_landed"), F.max("_latest")).first()
            landed = batch.sparkSession.read.schema(_landed(schema)).parquet(landing_root)
            # Folders of other days and files from before or after the batch are not read.
            landed = landed.where(F.col("arrival_date").isin([F.lit(d) for d in days]) & F.col("_metadata.file_modification_time").between(F.lit(since), F.lit(until)))
            # Rows that share id and arrival are equal copies.
            firsts = landed.select(*columns).join(new, ["id", "archived_at"], "left_semi").dropDuplicates(["id"])
            firsts.select(*columns).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
            if clock_root:
                clock = batch.sparkSession.range(1).select(F.lit(latest).cast("timestamp_ntz").alias("archived_at"))
                clock.write.mode("overwrite").parquet(f"{clock_root}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (
        seen.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
