"""Bronze pages -> flat rows: posts, metrics and included author profiles.

Input is a DataFrame of landed lines with at least ``file_name``,
``line_no`` and ``line`` (one JSON page per line); ``extract_date`` is kept
when present.  Lines that are not one complete JSON object yield no rows
here; :func:`corrupt_lines` lists them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.pages import page_is_valid, page_json, parse_page
from threadlens.schemas import METRICS, SILVER_POST_COLUMNS, SILVER_USER_COLUMNS

PAGE = "page"
POST_FIELDS = ["author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "text"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``page`` struct and a ``valid`` flag to landed lines.

    Lines that were parsed already (they have ``page``) are returned as they
    are, so one parse can feed posts, authors and the quarantine.
    """
    if PAGE in lines.columns and "valid" in lines.columns:
        return lines
    parsed = lines.withColumn(PAGE, parse_page("line"))
    return parsed.withColumn("valid", page_is_valid(F.col(PAGE)))


def _keys(lines: DataFrame) -> list[str]:
    # The identifying columns of a landed line that are carried to its rows.
    return [c for c in ("extract_date", "file_name", "line_no") if c in lines.columns]


def explode_posts(lines: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every valid page, with its position.

    Output: the line's keys, ``pos`` (0-based) and ``post`` (the element
    struct).  A missing, NULL or empty ``data`` gives no row; a page served
    twice gives its posts twice.
    """
    parsed = parse_lines(lines).where("valid")
    return parsed.select(*_keys(lines), F.posexplode(F.col(PAGE).getField("data")).alias("pos", "post"))


def project_post_fields(posts: DataFrame) -> DataFrame:
    """Lift the six named post fields of exploded posts to string columns."""
    keys = [c for c in posts.columns if c not in ("post",)]
    return posts.select(*keys, *[F.col("post").getField(f).alias(f) for f in POST_FIELDS])


def flatten_metrics(posts: DataFrame) -> DataFrame:
    """One column per public metric of exploded posts (NULL when absent)."""
    keys = [c for c in posts.columns if c not in ("post",)]
    metrics = F.col("post").getField("public_metrics")
    return posts.select(*keys, F.col("post").getField("id").alias("id"), *[metrics.getField(m).alias(m) for m in METRICS])


def silver_posts(lines: DataFrame) -> DataFrame:
    """Silver post rows of landed lines: the silver columns plus the line keys."""
    exploded = explode_posts(lines)
    post = F.col("post")
    metrics = post.getField("public_metrics")
    cols = []
    for c in SILVER_POST_COLUMNS:
        cols.append((metrics.getField(c) if c in METRICS else post.getField(c)).alias(c))
    return exploded.select(*_keys(lines), "pos", *cols)


def flatten_users(lines: DataFrame) -> DataFrame:
    """One row per element of ``includes.users`` of every valid page, duplicates kept."""
    parsed = parse_lines(lines).where("valid")
    users = parsed.select(
        *_keys(lines), F.posexplode(F.col(PAGE).getField("includes").getField("users")).alias("pos", "user")
    )
    return users.select(*_keys(lines), "pos", *[F.col("user").getField(c).alias(c) for c in SILVER_USER_COLUMNS])


def scan_pages(lines: DataFrame) -> DataFrame:
    """Per landed line: whether it is a valid page, and its main sizes and cursor."""
    parsed = parse_lines(lines)
    page = F.col(PAGE)
    v = F.col("valid")
    return parsed.select(
        *_keys(lines),
        v.alias("valid"),
        F.when(v, F.size(page.getField("data")).cast("int")).alias("n_posts_raw"),
        F.when(v, F.size(page.getField("includes").getField("users")).cast("int")).alias("n_users_raw"),
        F.when(v, page.getField("meta").getField("next_token")).alias("next_token"),
        F.when(v, page.getField("meta").getField("result_count")).alias("result_count"),
    ).select(
        *_keys(lines),
        "valid",
        # size() of a NULL array is -1 with the legacy setting and NULL otherwise.
        F.when(F.col("n_posts_raw") >= 0, F.col("n_posts_raw")).alias("n_posts"),
        F.when(F.col("n_users_raw") >= 0, F.col("n_users_raw")).alias("n_users"),
        "next_token",
        "result_count",
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that are not one complete JSON object (truncated, empty or junk)."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("valid")).select(*_keys(lines), F.char_length("line").cast("int").alias("n_chars"), "line")


def reserialise_pages(lines: DataFrame) -> DataFrame:
    """Valid pages parsed under the page schema and written back as one JSON line each."""
    parsed = parse_lines(lines).where("valid")
    return parsed.select(*_keys(lines), page_json(F.col(PAGE)).alias("json"))
