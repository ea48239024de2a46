"""Dates, instants and the daily search windows.

All functions here are zone-free: they never depend on the session time
zone.  Post times are ISO-8601 text in UTC (``2024-05-03T23:30:00.000Z``);
instants are returned as ``TIMESTAMP_NTZ`` holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post time we accept as an instant: date, 'T', time, optional fraction, 'Z'.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A run on date D searches [D-2 22:00, D 22:00) UTC: 48 hours, and
# consecutive runs overlap by 24 hours.
WINDOW_HOURS = 48
WINDOW_END_HOUR = 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def created_date(created_at: Column | str) -> Column:
    """Calendar day written in the first ten characters, NULL if not a valid date.

    The text is never converted to a timestamp first, so the session time
    zone cannot move a post to another day.
    """
    head = F.substring(_col(created_at), 1, 10)
    return F.when(head.rlike(_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def weekday(day: Column | str) -> Column:
    """English three-letter weekday name (Mon .. Sun); NULL for a NULL day."""
    return F.date_format(_col(day), "E")


def iso_instant(created_at: Column | str) -> Column:
    """UTC wall time of an ISO-8601 ``...Z`` instant as TIMESTAMP_NTZ; NULL if unreadable."""
    c = _col(created_at)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp_ntz"))


def hour_of(instant: Column | str) -> Column:
    """The instant truncated to its hour, still a zone-free TIMESTAMP_NTZ.

    (``date_trunc`` would return a session-zone timestamp.)
    """
    t = _col(instant)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def window_start(run_date: Column | str) -> Column:
    """Start of the search window of run date D: D-2 22:00 (TIMESTAMP_NTZ)."""
    d = F.date_sub(_col(run_date), 2)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(WINDOW_END_HOUR), F.lit(0), F.lit(0))


def window_end(run_date: Column | str) -> Column:
    """End (exclusive) of the search window of run date D: D 22:00 (TIMESTAMP_NTZ)."""
    d = _col(run_date)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(WINDOW_END_HOUR), F.lit(0), F.lit(0))


def run_dates_of(instant: Column | str) -> Column:
    """The two run dates whose windows hold an instant, as ``array<date>``.

    ``D-2 22:00 <= t < D 22:00`` is the same as ``date(t + 2h)`` being D-1 or D,
    so a post at t belongs to runs ``date(t + 2h)`` and the day after it.
    """
    shifted = F.to_date(_col(instant) + F.expr("INTERVAL 2 HOURS"))
    return F.array(shifted, F.date_add(shifted, 1))


def hour_slice(instant: Column | str, run_date: Column | str) -> Column:
    """Whole hours from the start of run D's window to the instant (0 .. 47)."""
    return F.floor(
        F.timestamp_diff("SECOND", window_start(run_date), _col(instant)) / F.lit(3600)
    ).cast("int")
