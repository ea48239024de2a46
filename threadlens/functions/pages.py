"""Parsing and writing search-result pages (one JSON object per line)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.schemas import PAGE


def parse_page(line: Column | str, schema: T.StructType = PAGE) -> Column:
    """Parse a line under the declared page schema, or another; NULL unless it is one complete JSON object.

    The line is read as the only element of an array: text after the object,
    a second object or a cut end then spoil the array or its length.
    Members outside the schema are ignored.
    """
    c = F.col(line) if isinstance(line, str) else line
    pages = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # Handed on through an array, so that the line is parsed once for both uses.
    return F.get(F.transform(F.array(pages), lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0)))), F.lit(0))


def page_is_valid(parsed: Column) -> Column:
    """True when a parsed line was one complete JSON object."""
    return parsed.isNotNull()


def page_json(page: Column) -> Column:
    """Serialise a page struct to one JSON line; non-ASCII text stays readable.

    NULL members are omitted, so a missing key stays missing.
    """
    return F.to_json(page)
