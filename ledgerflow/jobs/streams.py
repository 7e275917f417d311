"""Streaming jobs over a snapshot folder, each run to completion and then
restarted once from its checkpoint (the restart must reread nothing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.warehouse_setup import fresh_warehouse
from ledgerflow.streaming.fact import FACT, create_tables, sales_fact_stream
from ledgerflow.streaming.ingest import latest_customer_stream, line_ingest_stream, read_file_stream


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def streaming_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    checkpoint = f"{wh.root}/_checkpoints/invoice2_stream"
    _run_twice(lambda: line_ingest_stream(spark, read_file_stream(spark, folder, "invoice_line"), wh, checkpoint))
    return wh.read("bronze", "INVOICE2_STREAM")


def streaming_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    checkpoint = f"{wh.root}/_checkpoints/dim_customer_live"
    _run_twice(lambda: latest_customer_stream(spark, read_file_stream(spark, folder, "customer_master"), wh, checkpoint))
    return wh.read("gold", "dim_customer_live")


def streaming_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after lines, customers and headers have arrived as streams, in that order."""
    wh = fresh_warehouse(spark)
    tables = {"INVOICE2": "line_changes", "CUSTOMER": "customer_master", "INVOICE1": "invoice_header"}
    streams = {target: read_file_stream(spark, folder, table) for target, table in tables.items()}
    create_tables(wh, streams)
    for target, stream in streams.items():
        checkpoint = f"{wh.root}/_checkpoints/{target.lower()}"
        _run_twice(lambda: sales_fact_stream(stream, wh, target, checkpoint))
    return wh.read("gold", FACT)
