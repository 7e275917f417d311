"""Quality-check jobs over a snapshot folder's bronze tables.

These return the check results as data.  On the command line a job that
reports a failing check exits with 1, unless it is run with ``--report-only``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.models import SalesStar
from ledgerflow.operators.quality import duplicate_values, not_null_counts, relationship_violations
from ledgerflow.plans.checks import full_report, gold_report, silver_report
from ledgerflow.refresh import log_report


def line_not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rows per declared column of the clean invoice lines, with pass/fail."""
    lines = SalesStar.from_folder(spark, folder).stg_invoice2()
    counts = not_null_counts(lines, ["invoice_line_id", "invoice_no", "item_code", "quantity", "amount"])
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return counts.select("column_name", "failures", status.alias("status"))


def repeated_customer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer codes on two or more rows, with their row counts."""
    customers = SalesStar.from_folder(spark, folder).stg_customer()
    return duplicate_values(customers, "customer_code", "occurrences").select(
        "customer_code", F.col("occurrences").cast("long").alias("occurrences")
    )


def headers_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean headers whose customer code the customer dimension lacks."""
    star = SalesStar.from_folder(spark, folder)
    headers = star.stg_invoice1().select("invoice_id", "invoice_no", "customer_code")
    return relationship_violations(headers, "customer_code", star.dim_customer(), "customer_code").select(
        "invoice_id", "invoice_no", "customer_code"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar.from_folder(spark, folder)
    return full_report(star.silver() | star.checked_gold())


def silver_checks(spark: SparkSession, folder: str) -> DataFrame:
    return silver_report(SalesStar.from_folder(spark, folder).silver())


def gold_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The gold checks, run after the silver checks of the same models have been reported."""
    star = SalesStar.from_folder(spark, folder)
    log_report(silver_report(star.silver()).collect())
    return gold_report(star.checked_gold())
