"""Cursor chains of landed files: an audit, and the pages that a chain reaches.

Each landed file holds one chain: its first line was fetched without a
cursor and every later line with the ``next_token`` of the page before.
The per-line facts (valid JSON, next token) are computed JVM-side; only the
walk along one file's chain runs in Python, one file per group, and a file
holds a single hourly slice of a run.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.flatten import PAGE, parse_lines

AUDIT_SCHEMA = "file_name string, extract_date date, n_lines int, n_reached int, n_unreached int, status string"

REPLAY_SCHEMA = "file_name string, extract_date date, page_seq int, line_no int, n_posts int, status string"


def walk(rows: pd.DataFrame) -> tuple[str, list[int], list[int]]:
    """Follow one file's chain; returns (status, lines of valid pages reached, lines read).

    Status is the first event met: 'corrupt' (a line to read is not valid),
    'repeated' (the cursor to follow matches several lines, or a line is
    reached again), 'broken' (it matches none) or 'ok'.
    """
    by_cursor: dict = {}
    for rec in rows.itertuples(index=False):
        key = None if pd.isna(rec.cursor) else rec.cursor
        by_cursor.setdefault(key, []).append(rec)
    cursor = None
    read: list[int] = []
    seen: set[int] = set()
    reached: list[int] = []
    while True:
        found = by_cursor.get(cursor, [])
        if len(found) > 1:
            return "repeated", reached, read
        if not found:
            return "broken", reached, read
        rec = found[0]
        if rec.line_no in seen:
            return "repeated", reached, read
        read.append(rec.line_no)
        seen.add(rec.line_no)
        if not rec.valid:
            return "corrupt", reached, read
        reached.append(rec.line_no)
        token = None if pd.isna(rec.next_token) else rec.next_token
        if token is None or token == "":
            return "ok", reached, read
        cursor = token


def _facts(lines: DataFrame) -> DataFrame:
    """Per landed line: its cursor, whether it is valid and the next token, in one pass."""
    parsed = parse_lines(lines.select("extract_date", "file_name", "line_no", "cursor", "line"))
    token = F.when(F.col("valid"), F.col(PAGE).getField("meta").getField("next_token"))
    n_posts = F.when(F.col("valid"), F.size(F.coalesce(F.col(PAGE).getField("data"), F.array())))
    return parsed.select("file_name", "extract_date", "line_no", "cursor", "valid", token.alias("next_token"), n_posts.alias("n_posts"))


def _audit_one(rows: pd.DataFrame) -> pd.DataFrame:
    status, reached, read = walk(rows)
    n = len(rows)
    return pd.DataFrame(
        {
            "file_name": [rows["file_name"].iloc[0]],
            "extract_date": [rows["extract_date"].min()],
            "n_lines": [n],
            "n_reached": [len(reached)],
            "n_unreached": [n - len(read)],
            "status": [status],
        }
    )


def cursor_chain_audit(lines: DataFrame) -> DataFrame:
    """One row per landed file: lines, pages reached, lines never reached, chain status."""
    return _facts(lines).groupBy("file_name").applyInPandas(_audit_one, AUDIT_SCHEMA)


def _replay_one(rows: pd.DataFrame) -> pd.DataFrame:
    status, reached, _ = walk(rows)
    if status != "ok":
        return pd.DataFrame(
            {"file_name": rows["file_name"].iloc[:1], "extract_date": [rows["extract_date"].min()], "page_seq": [0], "line_no": [None], "n_posts": [None], "status": [status]}
        )
    pages = rows.drop_duplicates("line_no").set_index("line_no").loc[reached].reset_index()
    return pages.assign(page_seq=range(1, len(pages) + 1), status=status)[["file_name", "extract_date", "page_seq", "line_no", "n_posts", "status"]]


def replay_chains(lines: DataFrame) -> DataFrame:
    """The pages that each landed file's chain reaches, in order; for a failed chain one row with its status.

    Only cursors and counts leave the JVM, never the pages.
    """
    return _facts(lines).groupBy("file_name").applyInPandas(_replay_one, REPLAY_SCHEMA)


# Executors need not have this package installed: its worker-side code is
# shipped with the job, by value, instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
