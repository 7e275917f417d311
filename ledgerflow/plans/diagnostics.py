"""Diagnostics the declared checks do not cover.

The declared checks pass by construction on some gaps: lines lost in the
header join, headers naming unknown customers, dates that did not parse, item
attributes that disagree, reissued invoice numbers, colliding customer codes,
changes a strict cursor misses and rows deleted at the source.  Each function
here reports one of them from the models or the bronze and source tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cursor import cursor_literal
from ledgerflow.functions.dates import parse_date_text
from ledgerflow.functions.text import trim_spaces
from ledgerflow.operators.joins import fits_broadcast, lookup
from ledgerflow.operators.upsert import change_counts
from ledgerflow.sources.scans import cursor_type, incremental_scan


def orphan_lines(stg_invoice2: DataFrame, stg_invoice1: DataFrame) -> DataFrame:
    """Clean lines whose invoice number no clean header carries."""
    headers = stg_invoice1.select("invoice_no")
    return stg_invoice2.join(headers, "invoice_no", "left_anti").select("invoice_line_id", "invoice_no", "item_code", "amount")


def unknown_customers(stg_invoice1: DataFrame, stg_invoice2: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Header customer codes missing from the dimension, with invoice, line and amount totals."""
    known = dim_customer.select(F.col("customer_code").alias("dim_customer_code"))
    headers = stg_invoice1.where(F.col("customer_code").isNotNull())
    headers = lookup(headers, known, "customer_code", "dim_customer_code", "left_anti")
    headers = headers.select("invoice_no", "customer_code")
    # Lines are reduced to one row per invoice before meeting the headers.
    per_invoice = stg_invoice2.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )
    joined = headers.join(per_invoice, "invoice_no", "left")
    return joined.groupBy("customer_code").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def unparsed_dates(tables: dict[str, DataFrame], date_column: str = "date", key: str = "id") -> DataFrame:
    """Rows whose date text is present but does not parse: source, id, date."""
    parts = [
        df.where(F.col(date_column).isNotNull() & parse_date_text(date_column).isNull()).select(
            F.lit(name).alias("source"), F.col(key).alias("id"), F.col(date_column).alias("date")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def item_attribute_conflicts(stg_invoice2: DataFrame) -> DataFrame:
    """Item codes whose clean lines carry more than one barcode or name."""
    per_item = stg_invoice2.where(F.col("item_code").isNotNull()).groupBy("item_code").agg(
        F.count_distinct("barcode_no").cast("long").alias("barcodes"),
        F.count_distinct("item_name").cast("long").alias("names"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return per_item.where((F.col("barcodes") > 1) | (F.col("names") > 1))


def reissued_invoices(bronze_invoice_header: DataFrame) -> DataFrame:
    """Trimmed invoice numbers on several header rows, with the id the silver model keeps."""
    rows = bronze_invoice_header.where(F.col("invno").isNotNull()).select(
        trim_spaces("invno").alias("invoice_no"), "id", "last_updated", trim_spaces("custcode").alias("code")
    )
    # "Latest" order: NULL cursor newest, then newest cursor, then highest id (NULL highest).
    recency = F.struct(
        F.col("last_updated").isNull(), F.col("last_updated"), F.col("id").isNull(), F.col("id")
    )
    grouped = rows.groupBy("invoice_no").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.max_by("id", recency).alias("kept_id"),
        F.count_distinct("code").cast("long").alias("customer_codes"),
    )
    return grouped.where(F.col("versions") >= 2)


def customer_code_collisions(stg_customer: DataFrame) -> DataFrame:
    """Codes that are blank or equal another code but for letter case."""
    codes = stg_customer.where(F.col("customer_code").isNotNull()).groupBy("customer_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    same_lower = Window.partitionBy(F.lower("customer_code"))
    codes = codes.withColumn("__variants", F.count(F.lit(1)).over(same_lower))
    kind = F.when(F.col("customer_code") == "", F.lit("blank")).when(F.col("__variants") > 1, F.lit("case"))
    return codes.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("customer_code", "kind", "rows")


def fact_coverage(stg_invoice2: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """One row of coverage counts of the fact against the clean lines."""
    clean = stg_invoice2.agg(F.count(F.lit(1)).alias("clean_lines"))
    fact = fact_sales.agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(F.col("item_key").isNull()).alias("no_item"),
        F.count_if(F.col("invoice_date").isNull()).alias("no_date"),
        F.count_if(F.col("amount").isNull()).alias("no_amount"),
    )
    both = clean.unionByName(fact, allowMissingColumns=True).agg(
        *[F.max(c).cast("long").alias(c) for c in ["clean_lines", "fact_lines", "no_customer", "no_item", "no_date", "no_amount"]]
    )
    return both.select(
        "clean_lines",
        "fact_lines",
        (F.col("clean_lines") - F.col("fact_lines")).alias("lost_lines"),
        "no_customer",
        "no_item",
        "no_date",
        "no_amount",
    )


def missed_late_changes(source: DataFrame, bronze: DataFrame, saved: str, table_name: str, key: str = "id", cursor: str = "last_updated") -> DataFrame:
    """Source ids with a cursor at or before the saved cursor that bronze lacks."""
    bound = cursor_literal(saved, cursor_type(source, cursor))
    late = source.where(F.col(key).isNotNull() & F.col(cursor).isNotNull() & (F.col(cursor) <= bound))
    missing = late.join(bronze.select(key), key, "left_anti")
    return missing.groupBy(key).agg(F.max(cursor).alias("last_updated")).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "last_updated"
    )


def deleted_at_source(source: DataFrame, bronze: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Bronze rows whose id no source row has."""
    gone = bronze.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return gone.select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"), F.col("last_updated"))


def merge_change_counts(source: DataFrame, bronze: DataFrame, saved: str, table_name: str, key: str = "id", cursor: str = "last_updated") -> DataFrame:
    """What the pending batch would do to bronze: inserted, updated and unchanged ids."""
    batch = incremental_scan(source, cursor, saved)
    rows = batch.count()
    return change_counts(bronze, batch, key, batch_rows=rows).select(F.lit(table_name).alias("table_name"), "*")


def cursor_lag(source: DataFrame, saved: str, table_name: str, cursor: str = "last_updated") -> DataFrame:
    """How far a source is ahead of its saved cursor."""
    bound = cursor_literal(saved, cursor_type(source, cursor))
    return source.agg(
        F.lit(table_name).alias("table_name"),
        bound.alias("saved_cursor"),
        F.max(cursor).alias("source_max"),
        F.count_if(F.col(cursor) > bound).cast("long").alias("pending_rows"),
        F.count_if(F.col(cursor).isNull()).cast("long").alias("null_cursor_rows"),
    )


def repeated_rows(source: DataFrame, key: str = "id") -> DataFrame:
    """Ids on two or more rows, with the number of distinct versions among them.

    The repeated ids are found first by shuffling the key alone; only rows of
    those ids are then compared in full (the id set is broadcast when its
    measured size allows), so the whole-row comparison never shuffles the
    whole table.
    """
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
    )
    found = repeated.count()
    ids = F.broadcast(repeated) if fits_broadcast(repeated, found) else repeated
    everything = F.struct(*[F.col(c) for c in source.columns])
    rows = source.join(ids, key, "inner")
    grouped = rows.groupBy(key, "copies").agg(F.count_distinct(everything).cast("long").alias("versions"))
    return grouped.select(F.col(key).alias("id"), "copies", "versions")


def audit_run_summary(audit: DataFrame) -> DataFrame:
    """Load history per upper-cased target name."""
    success = F.col("status") == "SUCCESS"
    return audit.groupBy(F.upper("table_name").alias("table_name")).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failures"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded"),
        F.max(F.when(success, F.col("end_time"))).alias("last_success"),
    )


def approx_distinct(c, lg_config_k: int = 14):
    """Estimated distinct non-NULL values of a column with a DataFrame HLL sketch.

    Values are compared through their text form, which is one-to-one for a
    column of one type.  With ``lg_config_k`` = 14 the relative standard error
    is under 1%; sketches merge map-side, so no values are shuffled.  The prefix
    makes an empty text count, which a sketch would skip.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), lg_config_k))


def source_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Per table and column: rows, exact NULLs and an approximate distinct count.

    One aggregate per table covers all its columns.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            aggs.append(approx_distinct(c, lg_config_k).alias(f"d__{c}"))
        wide = df.agg(*aggs)
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"d__{c}").alias("approx_distinct"))
            for c in df.columns
        ]
        long = wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("e.column_name").alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col("e.nulls").cast("long").alias("nulls"),
                F.col("e.approx_distinct").cast("long").alias("approx_distinct"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def gate_offenders(batch: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """The batch rows that fail the key gate: NULL keys and every row of a repeated key.

    One row per offending key value (NULL keys form one group): table_name,
    id, rows (batch rows with it), versions (distinct rows among them, all
    columns compared) and the lowest and highest cursor among them.  This is
    what an operator needs to repair a source after a failed load.
    """
    everything = F.struct(*[F.col(c) for c in batch.columns])
    grouped = batch.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(everything).cast("long").alias("versions"),
        F.min("last_updated").alias("first_cursor"),
        F.max("last_updated").alias("last_cursor"),
    )
    offending = grouped.where(F.col("id").isNull() | (F.col("rows") > 1))
    return offending.select(F.lit(table_name).alias("table_name"), "*")
