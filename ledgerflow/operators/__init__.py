"""Table-agnostic DataFrame operators: they take column names as arguments and
know nothing of the sales schema."""

from ledgerflow.operators.columns import drop_null_keys, fold_columns, ingestion_stamp, select_rename
from ledgerflow.operators.grouping import attributes_per_key
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.latest import latest_per_key, newest_first
from ledgerflow.operators.numbering import number_rows
from ledgerflow.operators.quality import (
    Check,
    duplicate_values,
    evaluate_gate,
    key_gate,
    not_null_counts,
    relationship_violations,
    run_checks,
    unique_failures,
)
from ledgerflow.operators.upsert import change_counts, keyed_upsert

__all__ = [
    "Check",
    "attributes_per_key",
    "change_counts",
    "drop_null_keys",
    "duplicate_values",
    "evaluate_gate",
    "fold_columns",
    "ingestion_stamp",
    "key_gate",
    "keyed_upsert",
    "latest_per_key",
    "lookup",
    "newest_first",
    "not_null_counts",
    "number_rows",
    "relationship_violations",
    "run_checks",
    "select_rename",
    "unique_failures",
]
