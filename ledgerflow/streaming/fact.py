"""A sales fact that follows three streams: customers, invoice headers and invoice lines.

Every row that arrives is kept, so a line waits in its bronze copy until its
header comes, and a newer header or customer corrects the fact rows it reaches.
A micro-batch updates the fact first and its own bronze copy last: if it stops in
between, its replay finds the same changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.changes import FEED_COLUMNS, sales_fact_changes
from ledgerflow.streaming.ingest import newest_per_key
from ledgerflow.warehouse import Warehouse

FACT = "fact_sales_live"


def _newer_rows(batch: DataFrame, current: DataFrame, key: str, cursor: str) -> DataFrame:
    """The newest row per key of a micro-batch, where it is newer than the one held; a NULL cursor is oldest."""
    newest = newest_per_key(batch.where(F.col(key).isNotNull()), key, cursor)
    held = current.select(F.col(key).alias("__key"), F.col(cursor).alias("__cursor"))
    both = newest.join(held, F.col(key) == F.col("__key"), "left")
    dated = F.col(cursor).isNotNull()
    newer = F.col("__key").isNull() | (dated & F.coalesce(F.col(cursor) > F.col("__cursor"), F.lit(True)))
    return both.where(newer).select(*batch.columns)


def follow_source(warehouse: Warehouse, target: str, key: str = "id", cursor: str = "last_updated"):
    """A ``foreachBatch`` function: bring the fact and the bronze copy of ``target`` up to date."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        bronze = {t: warehouse.read("bronze", t) for t in ("CUSTOMER", "INVOICE1", "INVOICE2")}
        newer = _newer_rows(batch.select(*bronze[target].columns), bronze[target], key, cursor).checkpoint()
        changes = sales_fact_changes(bronze, {t: newer if t == target else table.limit(0) for t, table in bronze.items()}).checkpoint()
        fact = warehouse.read("gold", FACT)
        kept = fact.join(changes.select(FEED_COLUMNS[0]), FEED_COLUMNS[0], "left_anti")
        warehouse.replace("gold", FACT, kept.unionByName(changes.where("change <> 'delete'").drop("change")))
        older = bronze[target].join(newer.select(key), key, "left_anti").select(*newer.columns)
        warehouse.replace("bronze", target, older.unionByName(newer))

    return merge


def sales_fact_stream(source: DataFrame, warehouse: Warehouse, target: str, checkpoint: str) -> StreamingQuery:
    """Follow one source until all its present input is processed.

    The tables must exist (see :func:`create_tables`), and the three sources take
    turns, since each updates the same fact.
    """
    writer = source.writeStream.foreachBatch(follow_source(warehouse, target)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def create_tables(warehouse: Warehouse, sources: dict[str, DataFrame]) -> None:
    """Create the empty bronze copies, shaped like their sources, and the empty fact."""
    warehouse.create_layers()
    empty = {target: source.sparkSession.createDataFrame([], source.schema) for target, source in sources.items()}
    for target, rows in empty.items():
        warehouse.create_empty("bronze", target, rows.schema)
    fact = sales_fact_changes(empty, empty).drop("change")
    warehouse.create_empty("gold", FACT, fact.schema)
