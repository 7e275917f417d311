"""Sales reports over the fact and the clean models.

Sums of ``decimal(18,2)`` measures are ``decimal(28,2)``.  Rankings use a
range-partitioned numbering rather than a single-partition window, and the
top-k report keeps every item tied at the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.numbering import rank_by

MONEY = "decimal(28,2)"


def daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Per invoice date (NULL dates form one group): lines, invoices, quantity and amount."""
    return fact_sales.groupBy("invoice_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("invoice_no").cast("long").alias("invoices"),
        F.sum("quantity").cast(MONEY).alias("quantity"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def invoice_totals(fact_sales: DataFrame) -> DataFrame:
    """Per invoice number: header attributes, line count, sums and NULL-amount lines."""
    return fact_sales.groupBy("invoice_no").agg(
        F.max("invoice_id").alias("invoice_id"),
        F.max("invoice_date").alias("invoice_date"),
        F.max("customer_code").alias("customer_code"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast(MONEY).alias("quantity"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.count_if(F.col("amount").isNull()).cast("long").alias("null_amount_lines"),
    )


def customer_revenue(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("customer_code").alias("customer_code"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def customer_revenue_rank(fact_sales: DataFrame) -> DataFrame:
    """Every customer in the fact ranked by total amount (ties share a rank)."""
    ranked = rank_by(customer_revenue(fact_sales), "amount", "rank")
    return ranked.select("customer_id", "customer_code", "amount", "lines", F.col("rank").cast("long").alias("rank"))


def item_sales(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.where(F.col("item_key").isNotNull()).groupBy("item_key").agg(
        F.max("item_code").alias("item_code"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(MONEY).alias("quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def item_sales_rank(fact_sales: DataFrame, top: int = 20) -> DataFrame:
    """Items with rank <= ``top`` by quantity, all ties at the cut included.

    The cut value is the ``top``-th largest quantity, found by a distributed
    top-k; only items at or above it are ranked.
    """
    per_item = item_sales(fact_sales)
    cut = per_item.orderBy(F.col("quantity").desc()).limit(top).agg(F.min("quantity")).collect()[0][0]
    if cut is None:
        return per_item.withColumn("rank", F.lit(None).cast("long")).limit(0)
    leaders = per_item.where(F.col("quantity") >= F.lit(cut))
    ranked = rank_by(leaders, "quantity", "rank")
    return ranked.where(F.col("rank") <= top).select(
        "item_key", "item_code", "quantity", "amount", F.col("rank").cast("long").alias("rank")
    )


def approx_distinct_buyers_daily(stg_invoice1: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buying customer codes per invoice date, from mergeable HLL sketches."""
    rows = stg_invoice1.where(F.col("invoice_date").isNotNull() & F.col("customer_code").isNotNull())
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "customer_code"), lg_config_k)  # sketches skip empty text
    return rows.groupBy("invoice_date").agg(F.hll_sketch_estimate(sketch).cast("long").alias("approx_customers"))


def approx_amount_quantiles(fact_sales: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-NULL fact amounts, one row per quantile."""
    values = fact_sales.where(F.col("amount").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.agg(F.percentile_approx("amount", qs, accuracy).alias("v"))
    pairs = est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("amount"))).alias("p"))
    return pairs.select(F.col("p.q").cast("double").alias("q"), F.col("p.amount").cast("decimal(18,2)").alias("amount"))


def frequent_items(stg_invoice2: DataFrame, share: float = 0.01) -> DataFrame:
    """Item codes on at least ``share`` of the clean lines with an item code, with line counts.

    Counts are exact: partial aggregation keeps a hot item to one row per map
    task, so an exact count costs no more than a sketch here.
    """
    lines = stg_invoice2.where(F.col("item_code").isNotNull())
    total = lines.count()
    counts = lines.groupBy("item_code").agg(F.count(F.lit(1)).cast("long").alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= F.lit(share * total))
