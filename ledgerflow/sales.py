"""The sales star's tables: source names, bronze targets and load specs.

Three operational tables feed three bronze targets, each keyed by ``id`` with
``last_updated`` as the change cursor of the daily load:

=================  ===============  ===========  =====================
source table       source name      target       bronze table in a snapshot folder
=================  ===============  ===========  =====================
customer_master    customer         CUSTOMER     bronze_customer
invoice_header     invoice1         INVOICE1     bronze_invoice_header
invoice_line       invoice2         INVOICE2     bronze_invoice_line
=================  ===============  ===========  =====================
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadSpec:
    """One source table loaded into one bronze target."""

    source_name: str  # name used in failure audit rows and gate messages
    target: str  # upper-case bronze target name, also the cursor's table name
    key: str = "id"
    cursor: str = "last_updated"
    source_table: str = ""  # table name of the source in a snapshot folder
    bronze_table: str = ""  # table name of the bronze copy in a snapshot folder


SALES_LOADS: tuple[LoadSpec, ...] = (
    LoadSpec("customer", "CUSTOMER", source_table="customer_master", bronze_table="bronze_customer"),
    LoadSpec("invoice1", "INVOICE1", source_table="invoice_header", bronze_table="bronze_invoice_header"),
    LoadSpec("invoice2", "INVOICE2", source_table="invoice_line", bronze_table="bronze_invoice_line"),
)

LOADS_BY_TARGET = {spec.target: spec for spec in SALES_LOADS}

# Control tables of a snapshot folder and of the warehouse.
CURSOR_TABLE = "etl_watermark"
AUDIT_TABLE = "etl_audit_log"
SNAPSHOT_CURSOR_TABLE = "load_cursor"
SNAPSHOT_AUDIT_TABLE = "load_audit"


def spec_for(target: str) -> LoadSpec:
    return LOADS_BY_TARGET[target.upper()]
