"""Column expressions used by the models: trimming, name standardizing,
tolerant date parsing and cursor text.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from ledgerflow.functions.cursor import INITIAL_CURSOR, cursor_literal, format_cursor
from ledgerflow.functions.dates import DEFAULT_DATE_FORMATS, parse_date_sql, parse_date_text
from ledgerflow.functions.text import standardize_name, standardize_name_sql, trim_spaces, trim_spaces_sql

__all__ = [
    "DEFAULT_DATE_FORMATS",
    "INITIAL_CURSOR",
    "cursor_literal",
    "format_cursor",
    "parse_date_sql",
    "parse_date_text",
    "standardize_name",
    "standardize_name_sql",
    "trim_spaces",
    "trim_spaces_sql",
]
