"""Helpers to compare Spark results with DuckDB reference SQL, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["page_lines", "silver_tweet", "silver_user", "post_archive", "author_archive", "tracked_accounts", "reply_links", "labelled_posts"]


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalise(x)) for k, x in v.asDict().items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())
