"""Tumbling windows as column expressions.

Windows are epoch-aligned half-open intervals ``[start, start + size)``.  They
are computed with integer arithmetic on epoch microseconds, which is exact,
independent of the session time zone and stays inside whole-stage codegen.
A UTC calendar day is the 1-day window, because UTC days are epoch-aligned.

Sizes are given as Spark interval strings (``"5 seconds"``, ``"1 hour"``,
``"1 day"``) or as whole seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_SECOND = 1_000_000

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
    "week": 7 * 86_400 * MICROS_PER_SECOND,
}


def duration_micros(size: str | int | float) -> int:
    """Length of a duration in microseconds.

    Numbers are seconds; strings are ``"<n> <unit>[s]"`` terms, e.g.
    ``"1 hour"`` or ``"1 day 2 hours"``.
    """
    if isinstance(size, (int, float)):
        return int(round(size * MICROS_PER_SECOND))
    total = 0
    terms = re.findall(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)", size)
    if not terms:
        raise ValueError(f"cannot read duration {size!r}")
    for amount, unit in terms:
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {size!r}")
        total += int(round(float(amount) * _UNITS[unit]))
    if total <= 0:
        raise ValueError(f"duration must be positive: {size!r}")
    return total


def duration_millis(size: str | int | float) -> int:
    return duration_micros(size) // 1_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_micros(ts: ColumnOrName, size: str | int) -> Column:
    """Epoch microseconds of the start of the window holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(duration_micros(size)))


def window_start(ts: ColumnOrName, size: str | int) -> Column:
    """Start of the epoch-aligned window of ``size`` holding ``ts``.

    An event exactly on a boundary belongs to the later window.
    """
    return F.timestamp_micros(window_start_micros(ts, size))


def window_end(ts: ColumnOrName, size: str | int) -> Column:
    return F.timestamp_micros(window_start_micros(ts, size) + F.lit(duration_micros(size)))


def window_start_millis(ts: ColumnOrName, size: str | int) -> Column:
    """Window start in epoch milliseconds (exact: starts are whole milliseconds)."""
    return F.floor(window_start_micros(ts, size) / F.lit(1_000)).cast("bigint")


def epoch_millis(ts: ColumnOrName) -> Column:
    """Epoch milliseconds of ``ts``; sub-millisecond parts are dropped, never rounded."""
    return F.unix_millis(_col(ts))


def day_start(ts: ColumnOrName) -> Column:
    """Start of the UTC calendar day holding ``ts``."""
    return window_start(ts, "1 day")


def epoch_day(ts: ColumnOrName) -> Column:
    """Days since the epoch (UTC): a partition key for tables that are read by day."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def instant_text(ts: ColumnOrName) -> Column:
    """ISO-8601 UTC instant with a trailing ``Z``, milliseconds only when not zero.

    Needs the session time zone to be UTC (see :func:`shoplens.session.use_utc`).
    """
    c = _col(ts)
    has_millis = F.pmod(F.unix_millis(c), F.lit(1_000)) != 0
    return F.concat(
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(has_millis, F.date_format(c, ".SSS")).otherwise(F.lit("")),
        F.lit("Z"),
    )


def window_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``'<start> - <end>'`` text label of a window, both as UTC instants."""
    return F.concat(instant_text(start), F.lit(" - "), instant_text(end))
