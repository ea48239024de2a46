"""Partitioned tables of the lake and their write modes.

* ``replace_partitions`` replaces the requested dates of a date-partitioned
  table and leaves every other date alone; a requested date that has no rows
  ends up as an empty partition, so a rerun that finds nothing clears the
  old rows instead of leaving them behind.
* ``replace_table`` replaces a whole (small) table, e.g. gold.
* ``read_table`` reads every partition back as one table, the partition
  value becoming a typed column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from threadlens.session import new_run_dir


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def quoted(column: str) -> str:
    """A column name for use in expressions, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def _writer(df: DataFrame, fmt: str):
    w = df.write
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"')
    return w.format(fmt)


def replace_partitions(
    df: DataFrame,
    root: str,
    column: str,
    dates: Iterable[dt.date | str] | None = None,
    fmt: str = "parquet",
    keep_empty: bool = True,
) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the dates it covers.

    ``dates`` lists the dates this write is responsible for; those that come
    out without rows are overwritten with an empty partition (full schema).
    With ``keep_empty=False`` such a date is only cleared when it already
    holds files, which suits sparse tables such as a quarantine.  Dates not
    listed and not present in ``df`` are untouched.  The dates are read from
    the date column alone before the write, so nothing is cached.
    """
    requested = {_as_date(d) for d in dates} if dates is not None else set()
    data_cols = [quoted(c) for c in df.columns if c != column]
    present = {r[0] for r in df.select(column).distinct().collect()}
    if present:
        # Rebalance on the partition column: AQE gathers each date's rows
        # into few files and splits a large date into several.
        (
            _writer(df.select(*data_cols, column).hint("rebalance", column), fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .save(root)
        )
    empty = df.select(*data_cols).limit(0)
    missing = requested - present
    if missing and not keep_empty:
        missing &= existing_partitions(df.sparkSession, root, column, fmt)
    for d in sorted(missing):
        _writer(empty, fmt).mode("overwrite").save(f"{root.rstrip('/')}/{column}={d.isoformat()}")


def existing_partitions(spark: SparkSession, root: str, column: str, fmt: str = "parquet") -> set[dt.date]:
    """Dates that hold files under ``root`` (a file listing; no job is run)."""
    try:
        files = spark.read.format(fmt).load(root).inputFiles()
    except AnalysisException:
        return set()
    marker = f"/{column}="
    found = set()
    for f in files:
        if marker in f:
            value = f.split(marker, 1)[1].split("/", 1)[0]
            try:
                found.add(dt.date.fromisoformat(value))
            except ValueError:
                continue
    return found


def replace_table(df: DataFrame, path: str, fmt: str = "json", single_file: bool = False) -> None:
    """Replace a whole table with a new snapshot; nothing of the old one survives.

    ``single_file`` writes exactly one data file, for small tables handed to
    people or tools; it funnels the rows through one task, so keep it for
    tables of bounded size such as the daily gold table.
    """
    out = df.repartition(1) if single_file else df
    _writer(out, fmt).mode("overwrite").save(path)


def read_table(
    spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet", **options
) -> DataFrame:
    """Read a (date-partitioned) table; partition values become typed columns."""
    r = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        r = (
            r.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", _CSV_NULL_MARKER)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    if schema is not None:
        r = r.schema(schema)
    return r.load(root)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line in every file, quotes doubled (RFC 4180 style).

    NULL is written as an empty field and the empty string as ``""``, so the
    two stay apart when read back with :func:`read_table` (``fmt="csv"``).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Read-side marker for an unquoted empty field (how NULL is written).  The CSV
# reader turns an unquoted empty field into this marker and then into NULL,
# while a quoted empty field ("") becomes the empty string; a text equal to
# the marker (control characters around "null") would read as NULL.
_CSV_NULL_MARKER = "\u0001null\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its schema, keeping NULL and empty strings apart."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _CSV_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_by_day(df: DataFrame, path: str, column: str = "created_date", fmt: str = "parquet") -> None:
    """Write rows partitioned by their own creation day (one folder per day)."""
    _writer(df.hint("rebalance", column), fmt).mode("overwrite").partitionBy(column).save(path)


def export_clustered(
    df: DataFrame, path: str, column: str = "created_date", rows_per_file: int = 1_000_000, fmt: str = "parquet"
) -> None:
    """Write by creation day with each day's rows gathered into few files.

    A day with n rows is spread over ``ceil(n / rows_per_file)`` hash buckets
    and rows are shuffled on (day, bucket), so a large day is written by
    several tasks in parallel while a small day becomes a single file.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select(column, F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_file)), F.lit(1)).alias("_k"))
    buckets = F.broadcast(buckets)  # one row per calendar day
    salted = df.join(buckets, df[column].eqNullSafe(buckets[column]), "left").drop(buckets[column])
    salted = salted.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_k")))
    out = salted.repartition(column, "_b").drop("_b", "_k")
    _writer(out, fmt).mode("overwrite").partitionBy(column).save(path)


def export_sized(df: DataFrame, path: str, n_files: int, fmt: str = "parquet") -> None:
    """Deal the rows in turn into exactly ``n_files`` files of similar size.

    One task writes each file, so it has to read all of its rows.  They come to
    it in compressed columns, by way of a new folder for each file under the
    shared folder, which takes far fewer bytes than shuffled rows.
    """
    spark, share = df.sparkSession, "_export_file"
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its number within the partition
    dealt = df.withColumn(share, F.pmod(row + F.spark_partition_id(), F.lit(n_files)).cast("int"))
    work = new_run_dir(spark, "export-parts")
    dealt.write.option("compression", "zstd").partitionBy(share).parquet(work)
    rows = spark.read.schema(dealt.schema).parquet(work)
    files = [rows.where(F.col(share) == i).coalesce(1) for i in range(n_files)]
    # A union of single partitions alone would run as one task; the scan that finds nothing keeps them apart.
    apart = reduce(DataFrame.unionAll, files, rows.where(F.col(share) < 0)).drop(share)
    _writer(apart, fmt).mode("overwrite").save(path)


def data_files(df: DataFrame) -> DataFrame:
    """The data files behind a file-based DataFrame, one row per file with its row count."""
    return df.select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
