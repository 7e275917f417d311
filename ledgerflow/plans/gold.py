"""Gold models: the customer and item dimensions and the line-grain sales fact.

* ``dim_customer``: the latest cleaned row per customer code (no history); its
  key is the winning row's source id.
* ``dim_item``: one row per item code from all cleaned lines (also lines with
  no header); barcode and name are independent maxima, and ``item_key`` is a
  dense 1..N in code order, so a new early code shifts later keys and the fact
  is always rebuilt with the dimension.
* ``fact_sales``: one row per cleaned line with a header; customer and item
  keys are looked up and a miss leaves them NULL; measures are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.grouping import attributes_per_key
from ledgerflow.operators.joins import DEFAULT_HOT_ROWS, lookup
from ledgerflow.operators.latest import latest_per_key, newest_first
from ledgerflow.operators.numbering import number_rows_counted

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_code", "customer_name", "address", "last_updated"]
DIM_ITEM_COLUMNS = ["item_key", "item_code", "barcode_no", "item_name"]
FACT_SALES_COLUMNS = [
    "invoice_line_id",
    "invoice_id",
    "invoice_no",
    "invoice_date",
    "customer_id",
    "customer_code",
    "item_key",
    "item_code",
    "quantity",
    "unit_price",
    "discount",
    "amount",
    "last_updated",
]


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    latest = latest_per_key(stg_customer, ["customer_code"], newest_first("last_updated", "customer_id"))
    return latest.select(*DIM_CUSTOMER_COLUMNS)


def item_attributes(stg_invoice2: DataFrame) -> DataFrame:
    """Greatest barcode and greatest name per non-NULL item code, each on its own."""
    lines = stg_invoice2.where(F.col("item_code").isNotNull())
    return attributes_per_key(lines, "item_code", {"barcode_no": "barcode_no", "item_name": "item_name"})


def dim_item(stg_invoice2: DataFrame, num_partitions: int | None = None) -> DataFrame:
    return dim_item_counted(stg_invoice2, num_partitions)[0]


def dim_item_counted(stg_invoice2: DataFrame, num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """The item dimension and its row count (known without another pass)."""
    numbered, rows = number_rows_counted(item_attributes(stg_invoice2), [F.col("item_code").asc()], "item_key", num_partitions)
    return numbered.select(*DIM_ITEM_COLUMNS), rows


def headers_with_customer(
    stg_invoice1: DataFrame,
    dim_customer: DataFrame,
    dim_customer_rows: int | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Each cleaned header with the customer dimension looked up by code.

    Columns: invoice_id, invoice_no, invoice_date, customer_code (the
    header's), customer_id and dim_customer_code (the dimension's, NULL on a
    miss).
    """
    dim = dim_customer.select("customer_id", F.col("customer_code").alias("dim_customer_code"))
    headers = stg_invoice1.select("invoice_id", "invoice_no", "invoice_date", "customer_code")
    return lookup(headers, dim, "customer_code", "dim_customer_code", "left", dim_customer_rows, hot_rows=hot_rows)


def header_line_pairs(stg_invoice2: DataFrame, stg_invoice1: DataFrame) -> DataFrame:
    """Inner join of lines and headers on invoice number (one header per number)."""
    headers = stg_invoice1.select("invoice_no", "invoice_id", "invoice_date")
    lines = stg_invoice2.select("invoice_line_id", "invoice_no")
    return lines.join(headers, "invoice_no", "inner").select("invoice_line_id", "invoice_no", "invoice_id", "invoice_date")


def headers_for_lines(
    stg_invoice1: DataFrame,
    dim_customer: DataFrame,
    dim_customer_rows: int | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """The header columns of the fact, with the dimension's customer id and code."""
    return headers_with_customer(stg_invoice1, dim_customer, dim_customer_rows, hot_rows).select(
        "invoice_no", "invoice_id", "invoice_date", "customer_id", F.col("dim_customer_code").alias("customer_code")
    )


def invoiced_lines(stg_invoice2: DataFrame, headers: DataFrame) -> DataFrame:
    """Each cleaned line that has a header, with the header's columns: the rows of the fact."""
    lines = stg_invoice2.select(
        "invoice_line_id", "invoice_no", "item_code", "quantity", "unit_price", "discount", "amount", "last_updated"
    )
    return lines.join(headers, "invoice_no", "inner")


def fact_sales(
    stg_invoice2: DataFrame,
    stg_invoice1: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_customer_rows: int | None = None,
    dim_item_rows: int | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Lines joined to their header, with customer and item keys looked up.

    The customer lookup runs at header grain, before the line join: the header
    table is several times smaller than the lines, and a customer holding many
    invoices (a walk-in account) is then a hot key among headers only.  The
    line join itself is on invoice number; both of its sides are fresh
    shuffles, so adaptive execution can split a hot number.  Both lookups
    split hot keys (see :func:`ledgerflow.operators.joins.lookup`).
    """
    joined = invoiced_lines(stg_invoice2, headers_for_lines(stg_invoice1, dim_customer, dim_customer_rows, hot_rows))
    items = dim_item.select("item_key", F.col("item_code").alias("dim_item_code"))
    with_items = lookup(joined, items, "item_code", "dim_item_code", "left", dim_item_rows, hot_rows=hot_rows)
    return with_items.select(*FACT_SALES_COLUMNS)
