"""Fetching whole searches from a paged search service, and landing them as bronze.

A search is cut into slices.  The first page of a slice is fetched without a
cursor; each page names the cursor of the next in ``meta.next_token``, until
that is absent or empty.  Slices are independent, so tasks fetch them in
parallel; the pages of one slice follow each other.

Any service can be plugged in: a function that takes a slice's name and returns
``fetch(cursor) -> str``, the JSON text of a page.  Pages are handed on as they
arrive.  A slice that fails ends in a row that names the reason, and none of
its pages is landed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import spread
from threadlens.sources.bronze import land_lines

OK = "ok"
FETCHED = "file_name string, extract_date date, page_seq int, line string, status string"

Fetch = Callable[[str | None], str]


def _next_cursor(page: str) -> str | None:
    """The cursor that a page names; ValueError if the page is not one JSON object."""
    parsed = json.loads(page)
    if not isinstance(parsed, dict):
        raise ValueError("not a JSON object")
    meta = parsed.get("meta") or {}
    if not isinstance(meta, dict):
        raise ValueError("meta is not a JSON object")
    return meta.get("next_token") or None


def _pages(fetch: Fetch) -> Iterator[tuple[str | None, str]]:
    """(page, status) along a slice; after a failure one last row without a page."""
    cursor, asked = None, set()
    while True:
        asked.add(cursor)
        try:
            page = fetch(cursor)
        except LookupError:
            yield None, "broken"
            return
        try:
            cursor = _next_cursor(page)
        except ValueError:
            yield None, "corrupt"
            return
        yield page, OK
        if cursor is None:
            return
        if cursor in asked:
            yield None, "repeated"
            return


def fetch_searches(slices: DataFrame, service: Callable[[str], Fetch]) -> DataFrame:
    """All pages of the slices (``file_name``, ``extract_date``), each slice fetched by one task.

    Slices are dealt over the session's shuffle partitions first, so they are fetched side by side.
    ``fetch`` raises LookupError for a cursor that the service does not know.
    Other errors end the task, which Spark tries again.  Write the result
    before using it twice, or the service is asked twice.
    """

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, day in zip(batch["file_name"], batch["extract_date"]):
                for seq, (page, status) in enumerate(_pages(service(name)), 1):
                    yield pd.DataFrame({"file_name": [name], "extract_date": [day], "page_seq": [seq], "line": [page], "status": [status]})

    return spread(slices.select("file_name", "extract_date")).mapInPandas(fetch_all, FETCHED)


def land_searches(fetched: DataFrame, root: str) -> DataFrame:
    """Land the pages of whole slices in fetching order; returns the failed slices and why.

    All run dates of ``fetched`` are replaced, also those whose slices all
    failed.  Nothing of a failed slice is landed.
    """
    failed = fetched.where(F.col("status") != OK).select("file_name", "extract_date", "status")
    whole = fetched.where(F.col("status") == OK).join(failed, ["file_name", "extract_date"], "left_anti")
    lines = whole.select("extract_date", "file_name", F.col("page_seq").alias("line_no"), "line")
    land_lines(lines, root, dates=fetched.select("extract_date").distinct())
    return failed


# Executors need not have this package installed: its worker-side code is
# shipped with the job, by value, instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
