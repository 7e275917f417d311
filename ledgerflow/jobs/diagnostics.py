"""Diagnostic jobs over a snapshot folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.control import saved_cursor_or_initial
from ledgerflow.jobs.models import SalesStar
from ledgerflow.plans import diagnostics as D
from ledgerflow.sales import SALES_LOADS, SNAPSHOT_AUDIT_TABLE, SNAPSHOT_CURSOR_TABLE
from ledgerflow.sources.files import TableFolder


def _per_pair(spark: SparkSession, folder: str, build) -> DataFrame:
    tables = TableFolder(spark, folder)
    cursors = tables.read(SNAPSHOT_CURSOR_TABLE)
    parts = []
    for spec in SALES_LOADS:
        saved = saved_cursor_or_initial(cursors, spec.target)
        parts.append(build(spec, tables.read(spec.source_table), tables.read(spec.bronze_table), saved))
    return reduce(DataFrame.unionByName, parts)


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar.from_folder(spark, folder)
    return D.orphan_lines(star.stg_invoice2(), star.stg_invoice1())


def unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar.from_folder(spark, folder)
    return D.unknown_customers(star.stg_invoice1(), star.stg_invoice2(), star.dim_customer())


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return D.unparsed_dates(
        {"INVOICE1": tables.read("bronze_invoice_header"), "INVOICE2": tables.read("bronze_invoice_line")}
    )


def item_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return D.item_attribute_conflicts(SalesStar.from_folder(spark, folder).stg_invoice2())


def reissued_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return D.reissued_invoices(TableFolder(spark, folder).read("bronze_invoice_header"))


def customer_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return D.customer_code_collisions(SalesStar.from_folder(spark, folder).stg_customer())


def fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar.from_folder(spark, folder)
    return D.fact_coverage(star.stg_invoice2(), star.fact_sales())


def missed_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _per_pair(spark, folder, lambda spec, src, bronze, saved: D.missed_late_changes(src, bronze, saved, spec.target))


def deleted_at_source(spark: SparkSession, folder: str) -> DataFrame:
    return _per_pair(spark, folder, lambda spec, src, bronze, saved: D.deleted_at_source(src, bronze, spec.target))


def merge_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _per_pair(spark, folder, lambda spec, src, bronze, saved: D.merge_change_counts(src, bronze, saved, spec.target))


def cursor_lag(spark: SparkSession, folder: str) -> DataFrame:
    return _per_pair(spark, folder, lambda spec, src, bronze, saved: D.cursor_lag(src, saved, spec.target))


def audit_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.audit_run_summary(TableFolder(spark, folder).read(SNAPSHOT_AUDIT_TABLE))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return D.source_profile({spec.source_table: tables.read(spec.source_table) for spec in SALES_LOADS})


def repeated_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.repeated_rows(TableFolder(spark, folder).read("invoice_line"))


def gate_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the keys of its pending change batch that would fail the key gate."""

    def build(spec, src, bronze, saved):
        from ledgerflow.sources.scans import incremental_scan

        return D.gate_offenders(incremental_scan(src, spec.cursor, saved), spec.source_name, spec.key)

    return _per_pair(spark, folder, build)
