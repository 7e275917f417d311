"""Tolerant parsing of free-text dates.

A text parses only if the whole text has one of the accepted shapes and names a
real calendar date; anything else gives NULL and the row is kept.  Each shape is
guarded by a regular expression, because Spark's format-less date parse also
accepts partial dates such as ``2024`` or ``2024-01-05 junk``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes: (whole-text pattern, Spark datetime pattern).
# ISO date, ISO date with a time of day (time dropped), US month/day/year and
# day-monthname-year, with one- or two-digit day and month in the last two.
# Patterns avoid brace quantifiers so they can sit in formatted SQL text.
DEFAULT_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    ("^[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]$", "yyyy-MM-dd"),
    ("^[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]$", "yyyy-MM-dd HH:mm:ss"),
    ("^[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9][0-9][0-9]$", "M/d/yyyy"),
    ("^[0-9][0-9]?-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9][0-9][0-9][0-9]$", "d-MMM-yyyy"),
)


def parse_date_text(c: Column | str, formats: tuple[tuple[str, str], ...] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse a date text column tolerantly into a DATE column.

    The text is not trimmed first.  The first shape whose pattern matches the
    whole text decides the parse; an impossible date such as ``2024-13-45``
    gives NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    expr = None
    for regex, pattern in formats:
        cond = text.rlike(regex)
        value = F.try_to_date(text, pattern)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("date")


def parse_date_sql(column_sql: str, formats: tuple[tuple[str, str], ...] = DEFAULT_DATE_FORMATS) -> str:
    """The same parse as SQL text, for view definitions over catalog tables."""
    if not formats:
        return "CAST(NULL AS DATE)"
    branches = " ".join(
        f"WHEN {column_sql} RLIKE '{regex}' THEN try_to_date({column_sql}, '{pattern}')" for regex, pattern in formats
    )
    return f"CASE {branches} END"
