"""Currency and status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_code(c="currencyCode") -> Column:
    """Request currency as stored: surrounding spaces removed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def status_is(status: str, c="status") -> Column:
    """Status comparison ignoring case and trailing spaces (``succeeded`` is SUCCEEDED)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col)) == F.lit(status.upper())
