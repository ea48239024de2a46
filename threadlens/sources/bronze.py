"""The bronze layer: raw search pages as text, one page per line.

Layout: ``<root>/extract_date=D/file_name=F/block=B/part-*.txt``.  Each landed
file keeps its own folder, its lines in order and its bytes unchanged,
truncated last lines included.  It is cut into blocks of a fixed number of
lines, so that many tasks write and read a long one.
Landing a date again replaces that date's files and nothing else.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.schemas import PAGE

BLOCK_LINES = 500
BLOCK = ["extract_date", "file_name", "block"]

LANDED_FILES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("block", T.LongType()),
    ]
)


def land_lines(lines: DataFrame, root: str, dates: DataFrame | None = None) -> None:
    """Write landed lines (extract_date, file_name, line_no, line) as text files.

    Line numbers count from 1 in each file.  Rows are shuffled so that one task
    writes a whole block, in the order of its lines.  Landing a date again
    replaces it: its files are overwritten, and those that the new run no
    longer has are emptied.  ``dates`` (``extract_date``) names the dates of the
    run where some may have come out without lines.
    """
    lines = lines.withColumn("block", F.floor((F.col("line_no") - 1) / BLOCK_LINES))
    gone = _blocks_gone(lines, root, dates)
    out = lines.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "line_no").select(F.col("line").alias("value"), *BLOCK)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*BLOCK)
        .text(root)
    )
    for folder in gone:
        out.select("value").limit(0).write.mode("overwrite").text(folder)


def _blocks_gone(lines: DataFrame, root: str, dates: DataFrame | None) -> list[str]:
    """Folders of blocks that were landed for the dates, or those of ``lines``, but are not among them."""
    blocks = lines.select(*BLOCK).distinct()
    try:
        landed = lines.sparkSession.read.schema(LANDED_FILES).text(root)
    except AnalysisException:  # nothing was landed yet
        return []
    paths = landed.select(*BLOCK, F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct()
    rerun = paths.join(dates if dates is not None else blocks.select("extract_date").distinct(), "extract_date", "left_semi")
    return [unquote(r["folder"]) for r in rerun.join(blocks, BLOCK, "left_anti").select("folder").distinct().collect()]


def _lines_of_files(files: DataFrame) -> DataFrame:
    # Every landed line ends with a newline, so the last split element is empty.
    parts = F.split(F.col("value"), "\n", -1)
    kept = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    line_no = F.col("block") * BLOCK_LINES + F.col("pos") + 1
    return files.select(*BLOCK, F.posexplode(kept).alias("pos", "line")).select("extract_date", "file_name", line_no.cast("int").alias("line_no"), "line")


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read landed files back as (extract_date, file_name, line_no, line).

    Each block is read whole and split into lines, which is how the line
    numbers are recovered.  Where the landed numbers had gaps, they close up
    within a block.
    """
    files = spark.read.schema(LANDED_FILES).text(root, wholetext=True)
    return _lines_of_files(files)


def read_pages(spark: SparkSession, root: str, infer: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Read landed pages as nested rows (one per line), with ``extract_date``.

    By default under the declared page schema, so a quiet day still has
    every column; ``infer=True`` lets Spark infer the schema instead, which
    also surfaces members the declared schema does not know (an extra
    metric, for instance).  Under the default ``PERMISSIVE`` mode lines that
    are not JSON keep their text in ``_corrupt_record`` rather than
    disappearing; ``FAILFAST`` stops at the first such line instead.
    """
    reader = spark.read.option("mode", mode).option("columnNameOfCorruptRecord", "_corrupt_record")
    if not infer:
        schema = T.StructType(
            PAGE.fields
            + [T.StructField("_corrupt_record", T.StringType()), *LANDED_FILES.fields[1:]]
        )
        reader = reader.schema(schema)
    return reader.json(root)
