"""Column functions: dates and instants, keyword matching, page JSON."""

from threadlens.functions.dates import (
    created_date,
    iso_instant,
    run_dates_of,
    weekday,
    window_end,
    window_start,
)
from threadlens.functions.pages import page_is_valid, parse_page, page_json
from threadlens.functions.text import keyword_pattern, mentions, normalise_text

__all__ = [
    "created_date",
    "iso_instant",
    "run_dates_of",
    "weekday",
    "window_end",
    "window_start",
    "page_is_valid",
    "parse_page",
    "page_json",
    "keyword_pattern",
    "mentions",
    "normalise_text",
]
