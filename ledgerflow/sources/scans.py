"""Change scans over a source table.

An incremental scan keeps the rows whose cursor is strictly after the saved
cursor; a NULL cursor never qualifies.  The bound is a typed literal, so it is
pushed into the Parquet or JDBC scan.  A snapshot scan reads every row,
NULL cursors included, for a first load with no saved cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cursor import cursor_literal
from ledgerflow.operators.numbering import number_rows


def cursor_type(df: DataFrame, cursor_column: str) -> str:
    """Spark SQL type name of the cursor column, matched without regard to case."""
    for field in df.schema.fields:
        if field.name.lower() == cursor_column.lower():
            return field.dataType.simpleString()
    raise KeyError(f"cursor column {cursor_column} not found in {df.columns}")


def incremental_scan(source: DataFrame, cursor_column: str, after: str | None) -> DataFrame:
    """Rows whose cursor is strictly after ``after``; every row when ``after`` is None."""
    if after is None:
        return snapshot_scan(source)
    bound = cursor_literal(after, cursor_type(source, cursor_column))
    return source.where(F.col(cursor_column) > bound)


def window_scan(source: DataFrame, cursor_column: str, after: str, upto: str, include_lower: bool = False) -> DataFrame:
    """Rows with ``after < cursor <= upto`` (``after <= cursor`` when ``include_lower``)."""
    kind = cursor_type(source, cursor_column)
    lower, upper = cursor_literal(after, kind), cursor_literal(upto, kind)
    col = F.col(cursor_column)
    low_cond = col >= lower if include_lower else col > lower
    return source.where(low_cond & (col <= upper))


def snapshot_scan(source: DataFrame) -> DataFrame:
    """Every source row, NULL cursors and repeats included."""
    return source


def ordered_changes(batch: DataFrame, cursor_column: str, position_column: str = "position") -> DataFrame:
    """Number a change batch 1..n in ascending cursor order (ties in any order).

    The numbering is range-partitioned, not a single-partition window; a hash
    of the row breaks ties, so many rows sharing one cursor value still spread
    over several partitions.
    """
    tie_break = F.xxhash64(*[F.col(c) for c in batch.columns])
    return number_rows(batch, [F.col(cursor_column).asc_nulls_first(), tie_break], position_column)
