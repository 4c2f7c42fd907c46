"""Text helpers: white-space stripping, half-up rounding, value-as-text, glob patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Unicode aware), as Python's str.strip removes it.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(c, _OUTER_WS, "")


def round_half_up(c: Column, places: int = 2) -> Column:
    """SQL rounding (half away from zero) to ``places`` decimals."""
    return F.round(c, places)


def as_text(c: Column) -> Column:
    """The value rendered as text, nulls kept as null."""
    return c.cast("string")


def null_as_text(c: Column, marker: str = "NULL") -> Column:
    """The value as text with null rendered as ``marker`` (so NULL and the string 'NULL' collide)."""
    return F.coalesce(c.cast("string"), F.lit(marker))


def glob_to_regex(pattern: str) -> str:
    """Translate a topic glob (``*`` any characters, ``?`` one character) into an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def sql_like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern (``%``, ``_``) into an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (zone-free timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)
