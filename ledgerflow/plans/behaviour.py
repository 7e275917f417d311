"""What customers do over time, from the rows of the sales fact.

* ``items_bought_together``: pairs of items that share invoices, with their lift;
* ``customer_retention``: monthly cohorts and how many of them buy again;
* ``unbacked_returns``: returns of more than the customer had bought by that day;
* ``customer_history``: the versions of each customer with the sales of their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import DEFAULT_HOT_ROWS, lookup


def items_bought_together(lines: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of item codes on at least ``min_baskets`` common invoices.

    A basket is the set of distinct item codes on an invoice number.  Codes in
    too few baskets leave before any pair is formed.  Pairs are formed by joining
    the baskets with themselves on the invoice number and are counted before
    they are shuffled, so an item in every basket is one row per partner and
    task, never a task of its own.  Most pairs occur once, so they are joined and
    counted as item numbers; only pairs in enough baskets get their codes back.
    """
    baskets = lines.where(F.col("item_code").isNotNull()).select("invoice_no", "item_code").distinct().checkpoint()
    rows, all_baskets = baskets.agg(F.count(F.lit(1)), F.count_distinct("invoice_no")).first()
    frequent = baskets.groupBy(F.col("item_code").alias("code")).agg(F.count(F.lit(1)).alias("baskets_of"))
    # Numbers follow the order of the codes; the checkpoint keeps them the same in every use.
    frequent = frequent.where(F.col("baskets_of") >= min_baskets).sort("code").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    items = frequent.count()
    # No code can be hot when all baskets together are smaller than the threshold.
    hot_rows = DEFAULT_HOT_ROWS if rows >= DEFAULT_HOT_ROWS else None
    kept = lookup(baskets, frequent.select("code", "item"), "item_code", "code", "inner", items, hot_rows=hot_rows)
    a, b = (kept.select("invoice_no", F.col("item").alias(side)) for side in ("a", "b"))
    pairs = a.join(b, "invoice_no").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pairs.where(F.col("baskets") >= min_baskets)
    for side in ("a", "b"):
        codes = frequent.select("item", F.col("code").alias(f"item_{side}"), F.col("baskets_of").alias(f"baskets_{side}"))
        # Too large for a broadcast, both sides are fresh shuffles, so adaptive execution can split an item with many partners.
        pairs = lookup(pairs, codes, side, "item", "inner", items, hot_rows=None).drop("item")
    lift = F.col("baskets") * F.lit(all_baskets).cast("double") / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per monthly cohort and later month: active members and the size of the cohort.

    Each customer is reduced to the set of months they bought in before anything
    is counted; the first of these is their cohort.
    """
    dated = lines.where(F.col("customer_code").isNotNull() & F.col("invoice_date").isNotNull())
    months = dated.groupBy("customer_code").agg(F.collect_set(F.trunc("invoice_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    per_month = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    after = F.months_between("month", "cohort_month").cast("int")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", after.alias("months_after"), "customers", size.alias("cohort_size"))


def unbacked_returns(lines: DataFrame) -> DataFrame:
    """Returned lines on days when the customer's balance of that item is below zero.

    Lines are summed per customer, item and day first, so the running balance of
    the busiest pair has at most one row per day.
    """
    keys = ["customer_code", "item_code", "invoice_date"]
    known = lines.dropna(subset=[*keys, "quantity"])
    days = known.groupBy(*keys).agg(F.sum("quantity").alias("moved"))
    until = Window.partitionBy("customer_code", "item_code").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    short = days.withColumn("balance", F.sum("moved").over(until).cast("decimal(28,2)")).where("balance < 0").drop("moved")
    return known.where("quantity < 0").join(short, keys).select("invoice_line_id", *keys, "quantity", "balance")


def customer_history(stg_customer: DataFrame, lines: DataFrame) -> DataFrame:
    """Every dated version of a customer, its period, and the sales of that period.

    Versions follow each other by ``last_updated``, then id.  The first is also
    valid before its time and the last after it.  Sales are summed per customer
    and day; each day then finds its version by order, not by a range join.
    """
    order = ["last_updated", "customer_id"]
    by_code = Window.partitionBy("customer_code").orderBy(*order)
    versions = stg_customer.where(F.col("last_updated").isNotNull()).select(
        "customer_id", "customer_code", "customer_name", "address", "last_updated",
        F.row_number().over(by_code).alias("version"), F.lead("last_updated").over(by_code).alias("valid_to"),
    )
    days = lines.dropna(subset=["customer_code", "invoice_date"]).groupBy("customer_code", "invoice_date")
    days = days.agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    # A day comes after all versions of its midnight.
    marks = versions.select("customer_code", F.col("last_updated").alias("at"), F.lit(0).alias("is_day"), "version")
    marks = marks.withColumn("lines", F.lit(0).cast("bigint")).withColumn("amount", F.lit(None).cast("decimal(28,2)"))
    midnight = F.col("invoice_date").cast("timestamp_ntz").alias("at")
    sold = days.select("customer_code", midnight, F.lit(1).alias("is_day"), F.lit(None).cast("int").alias("version"), "lines", "amount")
    so_far = Window.partitionBy("customer_code").orderBy("at", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.unionByName(sold).withColumn("version", F.coalesce(F.max("version").over(so_far), F.lit(1)))
    sums = placed.where("is_day = 1").groupBy("customer_code", "version").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    valid_from = F.when(F.col("version") > 1, F.col("last_updated")).alias("valid_from")
    return versions.join(sums, ["customer_code", "version"], "left").select(
        "customer_id", "customer_code", "customer_name", "address", valid_from, "valid_to",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
