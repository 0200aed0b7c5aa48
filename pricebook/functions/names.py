"""Case-insensitive name handling.

Catalogue names arrive with case and trailing-space variants (``Storage``,
``STORAGE``, ``Storage ``). They compare equal when they match ignoring case and
trailing ASCII spaces; a no-break space is a real character. A merged group is
shown as its smallest spelling by code point, trailing spaces removed.

Keys stay plain strings built with ``lower``/``rtrim`` so that grouping keeps
whole-stage codegen and binary hashing; ids are never passed through here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Comparison key of a name: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def display_name(c, trim: bool = True) -> Column:
    """Aggregate: the smallest raw spelling of a group.

    With ``trim`` its trailing spaces are removed as well. The group's
    distinct spellings (a handful of case and space variants of one name) are
    gathered and the smallest taken; unlike ``min`` over strings this keeps
    the whole aggregation hash-based instead of forcing a sort-based one.
    """
    smallest = F.array_min(F.collect_set(_col(c)))
    return F.rtrim(smallest) if trim else smallest


def name_equals(c, value: str | None) -> Column:
    """True when the name equals ``value`` ignoring case and trailing spaces.

    A NULL name never matches.
    """
    return name_key(c) == F.lower(F.rtrim(F.lit(value)))
