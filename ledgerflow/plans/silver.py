"""Silver models: cleaned views over the bronze tables.

Each model is one SQL body with a ``{source}`` slot.  Bound to a DataFrame it
composes with other DataFrame code; bound to a bronze table name it becomes a
catalog view that re-reads bronze on every query, so a view follows the bronze
table across loads.

* ``stg_customer``: trimmed codes and addresses, upper-cased names, NULL codes
  dropped, no deduplication.
* ``stg_invoice1``: NULL invoice numbers dropped, dates parsed, the latest row
  kept per trimmed invoice number (newest cursor, NULL counting as newest, then
  the higher id).
* ``stg_invoice2``: NULL invoice numbers dropped, codes trimmed, names
  standardized, dates parsed, measures copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.dates import parse_date_sql

STG_CUSTOMER_SQL = """
SELECT id AS customer_id,
       trim(custcode) AS customer_code,
       upper(trim(custname)) AS customer_name,
       trim(address) AS address,
       last_updated
FROM {source}
WHERE custcode IS NOT NULL
"""

STG_INVOICE1_SQL = f"""
SELECT invoice_id,
       invoice_no,
       customer_code,
       {parse_date_sql("date_text")} AS invoice_date,
       last_updated
FROM (
    SELECT id AS invoice_id,
           trim(invno) AS invoice_no,
           trim(custcode) AS customer_code,
           `date` AS date_text,
           last_updated,
           row_number() OVER (PARTITION BY trim(invno)
                              ORDER BY last_updated DESC NULLS FIRST, id DESC NULLS FIRST) AS version_rank
    FROM {{source}}
    WHERE invno IS NOT NULL
) versions
WHERE version_rank = 1
"""

STG_INVOICE2_SQL = f"""
SELECT id AS invoice_line_id,
       trim(invno) AS invoice_no,
       trim(itemcode) AS item_code,
       trim(barcodeno) AS barcode_no,
       upper(trim(itemname)) AS item_name,
       qty AS quantity,
       unitprice AS unit_price,
       discount,
       amount,
       {parse_date_sql("`date`")} AS invoice_date,
       last_updated
FROM {{source}}
WHERE invno IS NOT NULL
"""

SILVER_SQL = {
    "stg_customer": STG_CUSTOMER_SQL,
    "stg_invoice1": STG_INVOICE1_SQL,
    "stg_invoice2": STG_INVOICE2_SQL,
}

# Bronze target feeding each silver model.
SILVER_SOURCES = {"stg_customer": "CUSTOMER", "stg_invoice1": "INVOICE1", "stg_invoice2": "INVOICE2"}


def _bind(sql: str, source: DataFrame) -> DataFrame:
    return source.sparkSession.sql(sql, source=source)


def stg_customer(bronze_customer: DataFrame) -> DataFrame:
    return _bind(STG_CUSTOMER_SQL, bronze_customer)


def stg_invoice1(bronze_invoice_header: DataFrame) -> DataFrame:
    return _bind(STG_INVOICE1_SQL, bronze_invoice_header)


def stg_invoice2(bronze_invoice_line: DataFrame) -> DataFrame:
    return _bind(STG_INVOICE2_SQL, bronze_invoice_line)


def view_sql(model: str, bronze_table: str) -> str:
    """The model's SQL reading a catalog table, for ``CREATE VIEW``."""
    return SILVER_SQL[model].format(source=bronze_table)
