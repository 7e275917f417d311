"""Silver and gold models, and their building blocks, over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.functions.text import standardize_name, trim_spaces
from ledgerflow.operators.columns import drop_null_keys, select_rename
from ledgerflow.operators.latest import latest_per_key, newest_first
from ledgerflow.operators.numbering import number_rows
from ledgerflow.plans import gold, products, silver
from ledgerflow.sources.files import TableFolder


class SalesStar:
    """The six sales models built lazily from bronze DataFrames, each built once."""

    def __init__(self, bronze_customer: DataFrame, bronze_invoice_header: DataFrame, bronze_invoice_line: DataFrame):
        self.bronze = {"CUSTOMER": bronze_customer, "INVOICE1": bronze_invoice_header, "INVOICE2": bronze_invoice_line}
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SalesStar":
        tables = TableFolder(spark, folder)
        return cls(tables.read("bronze_customer"), tables.read("bronze_invoice_header"), tables.read("bronze_invoice_line"))

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def stg_customer(self) -> DataFrame:
        return self._get("stg_customer", lambda: silver.stg_customer(self.bronze["CUSTOMER"]))

    def stg_invoice1(self) -> DataFrame:
        return self._get("stg_invoice1", lambda: silver.stg_invoice1(self.bronze["INVOICE1"]))

    def stg_invoice2(self) -> DataFrame:
        return self._get("stg_invoice2", lambda: silver.stg_invoice2(self.bronze["INVOICE2"]))

    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: gold.dim_customer(self.stg_customer()))

    def dim_item(self) -> DataFrame:
        if "dim_item" not in self._built:
            self._built["dim_item"], self._item_rows = gold.dim_item_counted(self.stg_invoice2())
        return self._built["dim_item"]

    def fact_sales(self) -> DataFrame:
        # The item dimension's row count comes with its numbering and decides
        # whether it is broadcast to the fact.
        def build() -> DataFrame:
            items = self.dim_item()
            return gold.fact_sales(self.stg_invoice2(), self.stg_invoice1(), self.dim_customer(), items, None, self._item_rows)

        return self._get("fact_sales", build)

    def dated_lines(self) -> DataFrame:
        """The fact's rows with their header's date, for reports that need no keys."""
        return gold.invoiced_lines(self.stg_invoice2(), self.stg_invoice1().select("invoice_no", "invoice_id", "invoice_date"))

    def customer_lines(self) -> DataFrame:
        """The fact's rows without item keys, for reports about customers and invoices."""
        return gold.invoiced_lines(self.stg_invoice2(), gold.headers_for_lines(self.stg_invoice1(), self.dim_customer()))

    def silver(self) -> dict[str, DataFrame]:
        return {"stg_customer": self.stg_customer(), "stg_invoice1": self.stg_invoice1(), "stg_invoice2": self.stg_invoice2()}

    def models(self) -> dict[str, DataFrame]:
        gold_models = {"dim_customer": self.dim_customer(), "dim_item": self.dim_item(), "fact_sales": self.fact_sales()}
        return self.silver() | gold_models

    def checked_gold(self) -> dict[str, DataFrame]:
        """The gold models for their checks; the fact's checked columns are computed once and checkpointed."""
        fact = self.fact_sales().select("invoice_line_id", "invoice_no", "amount", "customer_id", "item_key")
        return {"dim_customer": self.dim_customer(), "dim_item": self.dim_item(), "fact_sales": fact.checkpoint()}


# ------------------------------------------------------------------ building blocks


def select_rename_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers under the silver column names, values unchanged."""
    bronze = TableFolder(spark, folder).read("bronze_customer")
    return select_rename(
        bronze,
        {
            "customer_id": "id",
            "customer_code": "custcode",
            "customer_name": "custname",
            "address": "address",
            "last_updated": "last_updated",
        },
    )


def lines_with_invoice_number(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze invoice lines whose invoice number is not NULL (blank numbers kept)."""
    return drop_null_keys(TableFolder(spark, folder).read("bronze_invoice_line"), "invno")


def trimmed_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes and addresses with outer spaces removed, case kept."""
    bronze = TableFolder(spark, folder).read("bronze_customer")
    return bronze.select("id", trim_spaces("custcode").alias("custcode"), trim_spaces("address").alias("address"))


def standardized_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Item names trimmed and upper-cased."""
    bronze = TableFolder(spark, folder).read("bronze_invoice_line")
    return bronze.select("id", standardize_name("itemname").alias("item_name"))


def parsed_header_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Header date texts with their tolerant parse."""
    bronze = TableFolder(spark, folder).read("bronze_invoice_header")
    return bronze.select("id", "date", parse_date_text("date").alias("invoice_date"))


def latest_header_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest source header row per trimmed invoice number."""
    source = TableFolder(spark, folder).read("invoice_header").where(F.col("invno").isNotNull())
    keyed = source.withColumn("invoice_no", trim_spaces("invno"))
    latest = latest_per_key(keyed, ["invoice_no"], newest_first("last_updated", "id"))
    return latest.select("invoice_no", "id", "custcode", "date", "last_updated")


def item_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..N for the distinct trimmed item codes, in code order."""
    lines = TableFolder(spark, folder).read("bronze_invoice_line")
    codes = lines.where(F.col("itemcode").isNotNull()).select(trim_spaces("itemcode").alias("item_code")).distinct()
    return number_rows(codes, [F.col("item_code").asc()], "item_key").select("item_code", "item_key")


def item_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest barcode and greatest standardized name per item code."""
    return gold.item_attributes(SalesStar.from_folder(spark, folder).stg_invoice2())


def header_line_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines paired with their cleaned header."""
    star = SalesStar.from_folder(spark, folder)
    return gold.header_line_pairs(star.stg_invoice2(), star.stg_invoice1())


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headers with the customer dimension looked up; misses keep the header."""
    star = SalesStar.from_folder(spark, folder)
    looked = gold.headers_with_customer(star.stg_invoice1(), star.dim_customer())
    return looked.select("invoice_id", "invoice_no", "customer_code", "customer_id", "dim_customer_code")


# ------------------------------------------------------------------ models


def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).stg_customer()


def stg_invoice1(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).stg_invoice1()


def stg_invoice2(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).stg_invoice2()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).dim_customer()


def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).dim_item()


def item_master(spark: SparkSession, folder: str) -> DataFrame:
    """Products behind the item codes of the stored and the newly changed lines."""
    tables = TableFolder(spark, folder)
    lines = tables.read("bronze_invoice_line").unionByName(tables.read("line_changes"))
    return products.item_master(silver.stg_invoice2(lines))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return SalesStar.from_folder(spark, folder).fact_sales()
