"""Price arithmetic.

Prices are ``decimal(38,10)``. Sums are exact decimals, so the summation order
of a distributed aggregate cannot change them; a mean is the exact sum divided
by the count, converted to a double only at the end. Differences are taken
one digit narrower, because ``decimal(38,10) - decimal(38,10)`` would
otherwise round its result to nine decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def mean_as_double(c) -> Column:
    """Aggregate: exact decimal sum over the count, as a double (NULL for no values)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def price_difference(a, b) -> Column:
    """``a - b`` of two prices, exact at ten decimal places."""
    narrow = "decimal(37,10)"
    left = (F.col(a) if isinstance(a, str) else a).cast(narrow)
    right = (F.col(b) if isinstance(b, str) else b).cast(narrow)
    return (left - right).cast("decimal(38,10)")
