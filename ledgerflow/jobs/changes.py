"""Jobs about what a pending load would change, over a snapshot folder.

The lines come from ``line_changes``, the till system's own export of changed
lines, which never repeats an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.control import saved_cursor_or_initial
from ledgerflow.jobs.models import SalesStar
from ledgerflow.operators.quality import evaluate_gate
from ledgerflow.plans import changes
from ledgerflow.sales import SALES_LOADS, SNAPSHOT_CURSOR_TABLE, spec_for
from ledgerflow.sources.files import TableFolder
from ledgerflow.sources.scans import incremental_scan


def exported_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The source tables by source name, with the exported line changes as invoice lines."""
    tables = TableFolder(spark, folder)
    return {s.source_name: tables.read("line_changes" if s.target == "INVOICE2" else s.source_table) for s in SALES_LOADS}


def _pending(spark: SparkSession, folder: str, target: str) -> DataFrame:
    spec = spec_for(target)
    after = saved_cursor_or_initial(TableFolder(spark, folder).read(SNAPSHOT_CURSOR_TABLE), target)
    return incremental_scan(exported_sources(spark, folder)[spec.source_name], spec.cursor, after)


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the sales fact by the pending load; none if one of its batches would fail the key gate."""
    bronze = SalesStar.from_folder(spark, folder).bronze
    batches = {spec.target: _pending(spark, folder, spec.target) for spec in SALES_LOADS}
    passed = all(evaluate_gate(batches[spec.target], spec.key, spec.source_name).valid for spec in SALES_LOADS)
    if not passed:
        batches = {target: batch.limit(0) for target, batch in batches.items()}
    return changes.sales_fact_changes(bronze, batches)


def item_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Item codes that the pending lines renumber, with the fact rows that hold them."""
    star = SalesStar.from_folder(spark, folder)
    fact_lines = star.dated_lines().where(F.col("item_code").isNotNull())
    return changes.item_key_drift(star.bronze["INVOICE2"], _pending(spark, folder, "INVOICE2"), fact_lines)
