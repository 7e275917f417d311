"""Publishing and end-to-end refresh jobs over a snapshot folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.bronze import BronzeLoader, LoadFailed
from ledgerflow.jobs.warehouse_setup import control_of, open_snapshot, sources_of
from ledgerflow.operators.quality import ChecksFailed
from ledgerflow.plans import gold
from ledgerflow.plans.checks import full_report
from ledgerflow import refresh
from ledgerflow.sales import SALES_LOADS
from ledgerflow.trusted import publish_trusted_gold

COUNTS_SCHEMA = "model string, rows bigint"
REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    counts = refresh.silver_rows(wh)
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    counts = refresh.publish_gold(wh)
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def trusted_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish only gold rows that pass all checks; one row per quarantined row and failed check."""
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    failed = [
        rows.select(F.lit(model).alias("model"), F.col(rows.columns[0]).alias("row_id"), F.inline("failed_checks"))
        for model, rows in publish_trusted_gold(wh).items()
    ]
    return reduce(DataFrame.unionAll, failed)


def publish_line_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean invoice lines as silver.stg_invoice2 and read them back through the view."""
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    return wh.read("silver", "stg_invoice2")


def publish_item_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the item dimension as gold.dim_item and read it back."""
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    wh.replace("gold", "dim_item", gold.dim_item(wh.read("silver", "stg_invoice2")))
    return wh.read("gold", "dim_item")


def _report(spark: SparkSession, rows: list) -> DataFrame:
    schema = T.StructType.fromDDL(REPORT_SCHEMA)
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run in report-only mode: the 29 check rows, or none if the bronze load failed."""
    wh = open_snapshot(spark, folder)
    cursors, audit = control_of(wh)
    loader = BronzeLoader(wh, cursors, audit)
    try:
        result = refresh.daily_refresh(wh, loader, list(SALES_LOADS), sources_of(spark, folder), report_only=True)
    except LoadFailed:
        return spark.createDataFrame([], REPORT_SCHEMA)
    except ChecksFailed as failed:
        return _report(spark, failed.report_rows)
    return _report(spark, result.report)


def refreshed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silver views and gold tables refreshed from the folder's bronze, then all 29 checks."""
    wh = open_snapshot(spark, folder, with_control=False)
    refresh.publish_silver(wh)
    refresh.publish_gold(wh)
    return full_report(refresh.layer_models(wh))
