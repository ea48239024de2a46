"""Keyword matching and text normalisation, all as JVM-side regex functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword matches as a whole token: the characters around it must not be a
# Unicode letter, a Unicode digit or an underscore (or must be the text edge).
_WORD_CHAR = r"\p{L}\p{N}_"


def _quote(keyword: str) -> str:
    return re.escape(keyword.lower())


def keyword_pattern(keyword: str) -> str:
    """Java regex matching the keyword as a whole token in lower-cased text."""
    return rf"(^|[^{_WORD_CHAR}]){_quote(keyword)}($|[^{_WORD_CHAR}])"


def mentions(text: Column | str, keyword: str) -> Column:
    """True when the text mentions the keyword as a token, ignoring case.

    ``@Brand``, ``#BRAND``, ``brand's`` and ``(brand)`` match; ``brandcorp``,
    ``xbrand``, ``brand_help`` and ``#brand2024`` do not.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(c).rlike(keyword_pattern(keyword)), F.lit(False))


def mention_form_patterns(keyword: str) -> dict[str, str]:
    """Regexes for the three ways of writing the keyword: handle, hashtag, plain."""
    tail = rf"($|[^{_WORD_CHAR}])"
    kw = _quote(keyword)
    return {
        "handle": rf"@{kw}{tail}",
        "hashtag": rf"#{kw}{tail}",
        "plain": rf"(^|[^{_WORD_CHAR}@#]){kw}{tail}",
    }


def normalise_text(text: Column | str) -> Column:
    """Lower-case, collapse every run of white space to one space, trim the ends."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
