"""Text cleaning for business codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs, non-breaking spaces and case are kept, so ``' C1 '`` becomes ``'C1'``,
    ``'  '`` becomes ``''`` and ``'c1'`` stays different from ``'C1'``.
    Spark's one-argument ``trim`` strips exactly the space character.
    """
    return F.trim(_col(c))


def standardize_name(c: Column | str) -> Column:
    """Trim spaces, then upper-case by Unicode rules (``ß`` becomes ``SS``)."""
    return F.upper(trim_spaces(c))


def trim_spaces_sql(column_sql: str) -> str:
    """SQL text of :func:`trim_spaces`."""
    return f"trim({column_sql})"


def standardize_name_sql(column_sql: str) -> str:
    """SQL text of :func:`standardize_name`."""
    return f"upper(trim({column_sql}))"
