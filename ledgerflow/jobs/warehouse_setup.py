"""Opening a working warehouse over a snapshot folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerflow.control import AuditLog, CursorStore
from ledgerflow.sales import AUDIT_TABLE, CURSOR_TABLE, SALES_LOADS, SNAPSHOT_AUDIT_TABLE, SNAPSHOT_CURSOR_TABLE
from ledgerflow.session import new_work_dir
from ledgerflow.sources.files import TableFolder
from ledgerflow.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a new folder under the shared checkpoint folder, with its own schema names."""
    root = new_work_dir(spark, "warehouse")
    return Warehouse(spark, root, namespace=f"lf{uuid.uuid4().hex[:10]}_")


def open_snapshot(spark: SparkSession, folder: str, with_control: bool = True) -> Warehouse:
    """A working warehouse whose bronze tables are the folder's bronze copies.

    The folder's tables are attached without copying and are never written:
    every replacement or append lands under the new warehouse's root.
    """
    wh = fresh_warehouse(spark)
    wh.create_layers()
    tables = TableFolder(spark, folder)
    for spec in SALES_LOADS:
        wh.attach("bronze", spec.target, tables.path(spec.bronze_table))
    if with_control:
        wh.attach("bronze", CURSOR_TABLE, tables.path(SNAPSHOT_CURSOR_TABLE))
        wh.attach("bronze", AUDIT_TABLE, tables.path(SNAPSHOT_AUDIT_TABLE))
    return wh


def control_of(wh: Warehouse) -> tuple[CursorStore, AuditLog]:
    return CursorStore(wh, "bronze", CURSOR_TABLE), AuditLog(wh, "bronze", AUDIT_TABLE)


def sources_of(spark: SparkSession, folder: str) -> dict:
    tables = TableFolder(spark, folder)
    return {spec.source_name: tables.read(spec.source_table) for spec in SALES_LOADS}
