"""Saved-cursor text.

A saved cursor is stored as text ``yyyy-MM-dd HH:mm:ss`` followed by
``.ffffff`` when the microseconds are not zero, and read back as a timestamp of
the cursor column's type.  The first load starts after ``1900-01-01 00:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INITIAL_CURSOR = "1900-01-01 00:00:00"


def format_cursor(c: Column | str) -> Column:
    """Render a timestamp as saved-cursor text, keeping microseconds."""
    ts = F.col(c) if isinstance(c, str) else c
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def highest_cursor(df: DataFrame, column: str) -> Column:
    """The greatest cursor as the session's wall clock.

    A zoned timestamp would reach Python in the driver's own time zone.
    """
    zoned = isinstance(df.select(column).schema[0].dataType, T.TimestampType)
    return F.max(column).cast("timestamp_ntz") if zoned else F.max(column)


def cursor_literal(text: str, data_type: str = "timestamp_ntz") -> Column:
    """A typed literal for a saved cursor.

    The cast is folded to a constant by the optimizer, so a filter against it
    reaches the Parquet or JDBC scan as a pushed filter.
    """
    return F.lit(text).cast(data_type)
