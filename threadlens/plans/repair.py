"""Repairing damaged runs: run dates with cut or broken files are searched again and rebuilt.

Here bronze is a table of page lines partitioned by ``extract_date``.  It keeps
the cursor that each page was fetched with, so a file's chain can be followed
later.  A damaged date gets the pages of a new search of the archive and the
silver rows made of them; no other date is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.chains import cursor_chain_audit
from threadlens.plans import silver
from threadlens.plans.extract import as_landed_lines, extract_pages
from threadlens.sources.lake import read_table, replace_partitions


def damaged_files(pages: DataFrame) -> DataFrame:
    """Files whose cursors lead to a missing, repeated or incomplete page: extract_date, file_name, status.

    A file with pages under several dates is reported, and damages, each of them.
    """
    failed = cursor_chain_audit(pages).where(F.col("status") != "ok").select("file_name", "status")
    return pages.select("extract_date", "file_name").distinct().join(failed, "file_name").select("extract_date", "file_name", "status")


def repair_damaged_runs(
    spark: SparkSession, pages_root: str, silver_root: str, archive: DataFrame, authors: DataFrame, keyword: str, work: str
) -> DataFrame:
    """Search every damaged run date again and replace just its pages and silver rows; returns the damaged files.

    ``work`` is a new folder for the report and the pages found.  Bronze is
    replaced last: a repair that stops halfway leaves the date damaged, and
    the next one does it again.  Without damage nothing is written but the
    empty report.
    """
    damaged_files(read_table(spark, pages_root)).write.parquet(f"{work}/damaged")
    report = spark.read.parquet(f"{work}/damaged")
    dates = sorted(r[0] for r in report.select("extract_date").distinct().collect())
    if dates:
        as_landed_lines(extract_pages(archive, authors, keyword, dates)).write.parquet(f"{work}/pages")
        found = spark.read.parquet(f"{work}/pages")
        silver.transform(found, dates, silver_root, f"{silver_root}/quarantine")
        replace_partitions(found, pages_root, "extract_date", dates)
    return report
