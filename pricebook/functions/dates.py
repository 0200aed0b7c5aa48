"""Date and time rules of the feed and the run ledger.

Feed dates are text. Accepted forms are ``YYYY-MM-DD`` optionally followed by
``Thh:mm:ss``, a fraction and ``Z``; they are read as UTC wall-clock time and
stored as ``timestamp_ntz``. Anything else (``N/A``, empty text, ``2024-13-01``)
parses to NULL. Fractions finer than a microsecond are truncated.

Durations count boundaries crossed, as the ledger always has: both ends are
truncated to the unit before subtracting, so 00:59:59 to 03:00:00 crosses three
hour boundaries and 00:00:00.9 to 00:00:01.1 lasts one second.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted feed date text: date, optional time with optional fraction and Z.
FEED_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?Z?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_date_is_wellformed(c) -> Column:
    """True when the text has an accepted form (it may still be no real date)."""
    return F.coalesce(_col(c).rlike(FEED_DATE_PATTERN), F.lit(False))


def parse_feed_date(c) -> Column:
    """Feed date text to ``timestamp_ntz``; NULL when malformed or not a calendar date."""
    text = _col(c)
    return F.when(feed_date_is_wellformed(text), text.try_cast("timestamp_ntz"))


def hour_boundaries(start, end) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    return F.timestamp_diff(
        "HOUR", F.date_trunc("hour", _col(start)), F.date_trunc("hour", _col(end))
    )


def second_boundaries(start, end) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (negative if reversed)."""
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", _col(start)), F.date_trunc("second", _col(end))
    )


def snapshot_month_end(c="snapshotId") -> Column:
    """First instant after the month named by a ``yyyyMM`` snapshot id."""
    start = F.try_to_timestamp(F.concat(_col(c), F.lit("01")), F.lit("yyyyMMdd"))
    return F.add_months(start.cast("date"), 1).cast("timestamp_ntz")


def utc_literal(value) -> Column:
    """A UTC wall-clock instant as a ``timestamp_ntz`` literal.

    Python datetimes are passed as ISO text, so neither the Python process's
    local zone nor the session zone can shift them.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
