"""Streaming ingest into bronze and a streaming customer dimension.

``line_ingest_stream`` upserts each micro-batch into a keyed bronze copy.
Within a micro-batch and against the table, the row with the greatest cursor
wins (a NULL cursor loses), so replaying a micro-batch after a failure changes
nothing.  ``latest_customer_stream`` cleans customer rows as the silver model
does and keeps, per customer code, the latest row in Spark's state store (a
streaming aggregation); each micro-batch's changed codes are upserted into the
dimension table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.text import standardize_name, trim_spaces
from ledgerflow.operators.joins import fits_broadcast
from ledgerflow.warehouse import Warehouse


def read_file_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A Parquet table of ``folder``, one file or a folder of part files, read as a
    stream in micro-batches of about ``batch_bytes``."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    rows = spark.read.parquet(path)
    stream = spark.readStream.schema(rows.schema).option("maxBytesPerTrigger", batch_bytes)
    parts = rows.select("_metadata.file_name").limit(1).collect()
    if parts and parts[0][0] == f"{table}.parquet":
        # A stream reads folders, so a single file is picked out of its own.
        return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return stream.parquet(path)


def newest_per_key(df: DataFrame, key: str, cursor: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(cursor).desc_nulls_last())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def upsert_newest(warehouse: Warehouse, layer: str, table: str, key: str, cursor: str):
    """A ``foreachBatch`` function: merge a micro-batch into a keyed table, newest cursor winning."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col(key).isNotNull())
        if warehouse.supports_merge(layer, table):
            newest = newest_per_key(rows, key, cursor).alias("__batch")
            target = warehouse.qualified(layer, table)
            newer = F.expr(
                f"__batch.`{cursor}` > {target}.`{cursor}` OR ({target}.`{cursor}` IS NULL AND __batch.`{cursor}` IS NOT NULL)"
            )
            condition = F.expr(f"{target}.`{key}` = __batch.`{key}`")
            newest.mergeInto(f"{warehouse.schema(layer)}.{table.lower()}", condition).whenMatched(newer).updateAll().whenNotMatched().insertAll().merge()
            return
        if not warehouse.exists(layer, table):
            warehouse.replace(layer, table, newest_per_key(rows, key, cursor))
            return
        # Only the keys this micro-batch carries are compared with the table;
        # the rest of the table is carried over without a shuffle.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = warehouse.read(layer, table)
            newest = newest_per_key(rows.select(*current.columns), key, cursor)
            keys = newest.select(key)
            count = keys.count()
            keys = F.broadcast(keys) if fits_broadcast(keys, count) else keys
            touched = current.join(keys, key, "left_semi")
            winners = newest_per_key(touched.unionByName(newest), key, cursor)
            kept = current.join(keys, key, "left_anti")
            warehouse.replace(layer, table, kept.unionByName(winners))
        finally:
            batch.unpersist()

    return merge


def line_ingest_stream(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    table: str = "INVOICE2_STREAM",
    key: str = "id",
    cursor: str = "last_updated",
) -> StreamingQuery:
    """Start the ingest; with ``trigger(availableNow=True)`` it stops once all input is processed."""
    warehouse.create_layers(("bronze",))
    return (
        source.writeStream.foreachBatch(upsert_newest(warehouse, "bronze", table, key, cursor))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_customer_state(customers: DataFrame) -> DataFrame:
    """Clean streaming customer rows and keep the latest per code (state per code)."""
    clean = customers.where(F.col("custcode").isNotNull()).select(
        F.col("id").alias("customer_id"),
        trim_spaces("custcode").alias("customer_code"),
        standardize_name("custname").alias("customer_name"),
        trim_spaces("address").alias("address"),
        F.col("last_updated"),
    )
    # Latest: NULL cursor newest, then newest cursor, then highest id (NULL highest).
    recency = F.struct(
        F.col("last_updated").isNull().alias("undated"),
        F.col("last_updated").alias("cursor"),
        F.col("customer_id").isNull().alias("no_id"),
        F.col("customer_id").alias("id"),
        F.col("customer_name").alias("name"),
        F.col("address").alias("address"),
    )
    latest = clean.groupBy("customer_code").agg(F.max(recency).alias("latest"))
    return latest.select(
        F.col("latest.id").alias("customer_id"),
        "customer_code",
        F.col("latest.name").alias("customer_name"),
        F.col("latest.address").alias("address"),
        F.col("latest.cursor").alias("last_updated"),
    )


def upsert_by_code(warehouse: Warehouse, layer: str, table: str, key: str):
    """A ``foreachBatch`` function: replace the rows of the codes a micro-batch updated."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if not warehouse.exists(layer, table):
            warehouse.replace(layer, table, batch)
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = warehouse.read(layer, table)
            codes = batch.select(F.col(key).alias("__code"))
            count = codes.count()
            codes = F.broadcast(codes) if fits_broadcast(codes, count) else codes
            kept = current.join(codes, current[key].eqNullSafe(codes["__code"]), "left_anti")
            warehouse.replace(layer, table, kept.unionByName(batch.select(*current.columns)))
        finally:
            batch.unpersist()

    return merge


def latest_customer_stream(
    spark: SparkSession, source: DataFrame, warehouse: Warehouse, checkpoint: str, table: str = "dim_customer_live"
) -> StreamingQuery:
    """Start the streaming dimension; state and progress live under ``checkpoint``."""
    warehouse.create_layers(("gold",))
    return (
        latest_customer_state(source)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_by_code(warehouse, "gold", table, "customer_code"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
