"""What a pending bronze load changes further down.

Both functions look only at what the change batches can reach: the feed of the
sales fact rebuilds the touched invoices, and the drift of item keys follows from
the codes that the load adds or removes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import trim_spaces
from ledgerflow.operators.joins import fits_broadcast, lookup
from ledgerflow.operators.numbering import number_rows, running_totals
from ledgerflow.operators.upsert import keyed_upsert
from ledgerflow.plans import gold, silver

FEED_COLUMNS = [c for c in gold.FACT_SALES_COLUMNS if c != "item_key"]


def replaced_rows(table: DataFrame, batch: DataFrame, batch_rows: int | None = None, key: str = "id") -> DataFrame:
    """The rows of ``table`` that an upsert of ``batch`` replaces."""
    keys = batch.select(key)
    return table.join(F.broadcast(keys) if fits_broadcast(keys, batch_rows) else keys, key, "left_semi").select(*table.columns)


def _changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes whose customer id differs between two customer dimensions."""
    old = before.select("customer_code", F.col("customer_id").alias("old_id"))
    both = old.join(after.select("customer_code", "customer_id"), "customer_code", "full")
    return both.where(~F.col("old_id").eqNullSafe(F.col("customer_id"))).select(F.col("customer_code").alias("changed_code"))


def sales_fact_changes(bronze: dict[str, DataFrame], batches: dict[str, DataFrame]) -> DataFrame:
    """Rows of the sales fact that loading ``batches`` inserts, updates or deletes.

    Both arguments hold a table for ``CUSTOMER``, ``INVOICE1`` and ``INVOICE2``; ids
    are unique in each.  A line can change because its header, the winning header
    of its number or its customer did, so first the invoice numbers that any of
    these reach are collected.  The fact is then built for these invoices only,
    before and after, and compared line by line.  Item keys are left out, since a
    new item code renumbers them.
    """
    batches = {target: batch.checkpoint() for target, batch in batches.items()}
    rows = {target: batch.count() for target, batch in batches.items()}
    customers = {
        "before": gold.dim_customer(silver.stg_customer(bronze["CUSTOMER"])),
        "after": gold.dim_customer(silver.stg_customer(keyed_upsert(bronze["CUSTOMER"], batches["CUSTOMER"], "id", rows["CUSTOMER"]))),
    }
    codes = _changed_customers(customers["before"], customers["after"]).checkpoint()
    headers = bronze["INVOICE1"].select("invno", "custcode").unionAll(batches["INVOICE1"].select("invno", "custcode"))
    headers = headers.select("invno", trim_spaces("custcode").alias("code"))
    reached = [lookup(headers, codes, "code", "changed_code", "left_semi", codes.count()).select("invno")]
    for target in ("INVOICE1", "INVOICE2"):
        reached += [batches[target].select("invno"), replaced_rows(bronze[target], batches[target], rows[target]).select("invno")]
    numbers = reduce(DataFrame.unionAll, reached).select(trim_spaces("invno").alias("touched_no")).dropna().distinct().checkpoint()
    touched_rows = numbers.count()

    def of_touched_invoices(target: str) -> DataFrame:
        table = bronze[target]
        named = table.withColumn("__number", trim_spaces("invno"))
        return lookup(named, numbers, "__number", "touched_no", "left_semi", touched_rows).select(*table.columns).checkpoint()

    tables = {target: of_touched_invoices(target) for target in ("INVOICE1", "INVOICE2")}

    def fact(when: str) -> DataFrame:
        now = tables if when == "before" else {t: keyed_upsert(table, batches[t], "id", rows[t]) for t, table in tables.items()}
        headers = gold.headers_for_lines(silver.stg_invoice1(now["INVOICE1"]), customers[when])
        return gold.invoiced_lines(silver.stg_invoice2(now["INVOICE2"]), headers).select(*FEED_COLUMNS)

    key = FEED_COLUMNS[0]
    before, after = (fact(when).select(key, F.struct(*FEED_COLUMNS[1:]).alias(when)) for when in ("before", "after"))
    both = before.join(after, key, "full").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return both.select(key, change.alias("change"), F.coalesce("after", "before").alias("row")).select(key, "change", "row.*")


def item_key_drift(bronze_lines: DataFrame, batch: DataFrame, fact_lines: DataFrame) -> DataFrame:
    """Item codes whose dense key changes when ``batch`` is loaded into the lines.

    A code's key is the number of codes up to it, so the old and the new key are
    two running counts over the codes that either side holds.  ``fact_rows`` counts
    the rows of ``fact_lines`` that carry the code.
    """
    batch = batch.checkpoint()

    def codes(lines: DataFrame, held: int, pending: int) -> DataFrame:
        kept = lines.where(F.col("invno").isNotNull() & F.col("itemcode").isNotNull())
        return kept.select(trim_spaces("itemcode").alias("item_code"), F.lit(held).alias("held"), F.lit(pending).alias("pending"))

    # Lines of a code now, and how many the load adds less those it replaces.
    counted = codes(bronze_lines, 1, 0).unionAll(codes(batch, 0, 1)).unionAll(codes(replaced_rows(bronze_lines, batch, batch.count()), 0, -1))
    counted = counted.groupBy("item_code").agg(F.sum("held").alias("before"), (F.sum("held") + F.sum("pending")).alias("after"))
    present = {name: (F.col(side) > 0).cast("int") for name, side in (("old_key", "before"), ("new_key", "after"))}
    keys = running_totals(number_rows(counted, [F.col("item_code").asc()], "place"), "place", present)
    moved = keys.where("before > 0 AND after > 0 AND old_key <> new_key").select("item_code", "old_key", "new_key")
    sold = fact_lines.groupBy(F.col("item_code").alias("sold_code")).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = moved.join(sold, F.col("item_code") == F.col("sold_code"), "left")
    return joined.select("item_code", "old_key", "new_key", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))
