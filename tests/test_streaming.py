"""Streaming jobs: state across micro-batches and restarts that reread nothing."""

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder
from ledgerflow.jobs.models import SalesStar
from ledgerflow.session import new_work_dir
from ledgerflow.streaming.ingest import latest_customer_stream, line_ingest_stream
from ledgerflow.warehouse import Warehouse


def split_into_files(spark, table, out, parts=3):
    """Write the table as several files, oldest changes first, so a stream sees them in turns."""
    df = spark.read.parquet(os.path.join(folder("odd"), f"{table}.parquet"))
    order = Window.orderBy(F.col("last_updated").asc_nulls_first(), "id")
    ranked = df.withColumn("__part", F.ntile(parts).over(order))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(out, f"part{p}"))
    return df.schema


def file_stream(spark, schema, out):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(out)


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return [p["numInputRows"] for p in query.recentProgress]


def test_latest_customer_keeps_state_across_batches_and_restarts(spark, tmp_path):
    schema = split_into_files(spark, "customer_master", str(tmp_path))
    wh = Warehouse(spark, new_work_dir(spark, "stream"), namespace=f"s{uuid.uuid4().hex[:8]}_")
    checkpoint = f"{wh.root}/_cp"
    first = run(latest_customer_stream(spark, file_stream(spark, schema, str(tmp_path)), wh, checkpoint))
    assert len([n for n in first if n > 0]) == 3
    again = run(latest_customer_stream(spark, file_stream(spark, schema, str(tmp_path)), wh, checkpoint))
    assert sum(again) == 0
    # Rows tied on cursor and id may differ in name and address; the winner's
    # code, id and cursor are fixed.
    got = {r["customer_code"]: (r["customer_id"], r["last_updated"]) for r in wh.read("gold", "dim_customer_live").collect()}
    bronze = spark.read.parquet(os.path.join(folder("odd"), "customer_master.parquet"))
    star = SalesStar(bronze, bronze.limit(0), bronze.limit(0))
    want = {r["customer_code"]: (r["customer_id"], r["last_updated"]) for r in star.dim_customer().collect()}
    assert got == want


def test_line_ingest_newest_wins_across_batches(spark, tmp_path):
    schema = split_into_files(spark, "invoice_line", str(tmp_path))
    wh = Warehouse(spark, new_work_dir(spark, "stream"), namespace=f"s{uuid.uuid4().hex[:8]}_")
    checkpoint = f"{wh.root}/_cp"
    run(line_ingest_stream(spark, file_stream(spark, schema, str(tmp_path)), wh, checkpoint))
    assert sum(run(line_ingest_stream(spark, file_stream(spark, schema, str(tmp_path)), wh, checkpoint))) == 0
    got = wh.read("bronze", "INVOICE2_STREAM")
    src = spark.read.parquet(os.path.join(folder("odd"), "invoice_line.parquet")).where("id IS NOT NULL")
    assert got.count() == src.select("id").distinct().count()
    newest = src.groupBy("id").agg(F.max("last_updated").alias("m"))
    assert got.join(newest, "id").where(~F.col("last_updated").eqNullSafe(F.col("m"))).count() == 0
