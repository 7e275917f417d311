"""Sales report jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.models import SalesStar
from ledgerflow.plans import behaviour
from ledgerflow.plans import reports as R


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sales(SalesStar.from_folder(spark, folder).dated_lines())


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_revenue_rank(SalesStar.from_folder(spark, folder).customer_lines())


def item_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.item_sales_rank(SalesStar.from_folder(spark, folder).fact_sales())


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.invoice_totals(SalesStar.from_folder(spark, folder).customer_lines())


def approx_distinct_buyers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_buyers_daily(SalesStar.from_folder(spark, folder).stg_invoice1())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_amount_quantiles(SalesStar.from_folder(spark, folder).dated_lines())


def approx_item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return R.frequent_items(SalesStar.from_folder(spark, folder).stg_invoice2())


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.items_bought_together(SalesStar.from_folder(spark, folder).dated_lines())


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.customer_retention(SalesStar.from_folder(spark, folder).customer_lines())


def unbacked_returns(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.unbacked_returns(SalesStar.from_folder(spark, folder).customer_lines())


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    star = SalesStar.from_folder(spark, folder)
    return behaviour.customer_history(star.stg_customer(), star.customer_lines())
