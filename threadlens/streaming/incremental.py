"""Incremental bronze -> silver as a Structured Streaming job.

The stream watches the bronze root; each micro-batch names the landed files
that are new.  The batch's extract dates are rebuilt whole from bronze
(every file of the date, not just the new ones), which makes a batch
idempotent: a batch replayed after a failure, a date split across batches
and a re-landed date all end with the same partitions.  The checkpoint
records which files were processed, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.plans.silver import transform
from threadlens.sources.bronze import LANDED_FILES, read_landed


def start_incremental_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the stream with an available-now trigger: process what has landed, then stop."""
    reader = spark.readStream.schema(LANDED_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(bronze_root, wholetext=True).select("extract_date")

    def rebuild_dates(batch: DataFrame, batch_id: int) -> None:
        # One row per new block: the dates are a handful of values.
        dates = sorted(r[0] for r in batch.distinct().collect() if r[0] is not None)
        if not dates:
            return
        lines = read_landed(spark, bronze_root).where(F.col("extract_date").isin([F.lit(d) for d in dates]))
        transform(lines, dates, silver_root, quarantine_root, fmt)

    return (
        files.writeStream.foreachBatch(rebuild_dates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
