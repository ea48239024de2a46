"""Bronze -> silver: landed pages flattened into post and author tables.

Silver tables are partitioned by ``process_date`` (the run date of the
extract).  A transform replaces exactly the dates it was asked for: a date
whose pages hold no posts becomes an empty partition with the full schema,
so a rerun never leaves stale rows behind.  Lines that are not valid JSON
are written to a quarantine table instead of being silently dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.flatten import corrupt_lines, flatten_users, parse_lines, silver_posts
from threadlens.schemas import SILVER_POST_COLUMNS, SILVER_USER_COLUMNS
from threadlens.session import spread
from threadlens.sources.lake import replace_partitions

# Parsed pages are kept while their outputs are written; a long backfill keeps a month of them at a time.
DATES_AT_ONCE = 31


def posts_of(lines: DataFrame) -> DataFrame:
    """Silver post rows of landed lines: silver columns and process_date."""
    return silver_posts(lines).select(*SILVER_POST_COLUMNS, F.col("extract_date").alias("process_date"))


def users_of(lines: DataFrame) -> DataFrame:
    """Silver author rows of landed lines: one per included profile, duplicates kept."""
    return flatten_users(lines).select(*SILVER_USER_COLUMNS, F.col("extract_date").alias("process_date"))


def transform(
    lines: DataFrame,
    dates: Sequence[dt.date],
    silver_root: str,
    quarantine_root: str,
    fmt: str = "parquet",
) -> None:
    """Flatten the landed lines of ``dates`` into silver posts, authors and quarantine.

    Each of the three tables gets its ``dates`` replaced (empty ones too);
    other dates are untouched.  The same input always gives the same
    partitions, so a rerun is harmless.
    """
    for first in range(0, len(dates), DATES_AT_ONCE):
        _transform(lines, dates[first : first + DATES_AT_ONCE], silver_root, quarantine_root, fmt)


def _transform(lines: DataFrame, dates: Sequence[dt.date], silver_root: str, quarantine_root: str, fmt: str) -> None:
    wanted = lines.where(F.col("extract_date").isin([F.lit(d) for d in dates]))
    # Parsed once and kept for the three outputs; a lost block is re-parsed from bronze.
    raw = spread(wanted.select("extract_date", "file_name", "line_no", "line"))
    parsed = parse_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_partitions(posts_of(parsed), f"{silver_root}/tweet", "process_date", dates, fmt)
        replace_partitions(users_of(parsed), f"{silver_root}/user", "process_date", dates, fmt)
        bad = corrupt_lines(parsed).select("file_name", "line_no", "n_chars", "line", F.col("extract_date").alias("process_date"))
        replace_partitions(bad, quarantine_root, "process_date", dates, fmt, keep_empty=False)
    finally:
        parsed.unpersist()
