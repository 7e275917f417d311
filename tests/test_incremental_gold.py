"""Two incremental loads give the same gold star as one load of the same rows."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder
from ledgerflow import refresh
from ledgerflow.bronze import BronzeLoader
from ledgerflow.control import AuditLog, CursorStore
from ledgerflow.operators.quality import ChecksFailed
from ledgerflow.sales import SALES_LOADS
from ledgerflow.session import new_work_dir
from ledgerflow.warehouse import Warehouse


def clean_sources(spark):
    """The sf0.001 sources with one row per id (newest), NULL ids and cursors dropped, so every gate passes."""
    out = {}
    for spec in SALES_LOADS:
        df = spark.read.parquet(os.path.join(folder("sf0.001"), f"{spec.source_table}.parquet"))
        w = Window.partitionBy("id").orderBy(F.col("last_updated").desc())
        df = df.where("id IS NOT NULL AND last_updated IS NOT NULL")
        out[spec.source_name] = df.withColumn("__k", F.row_number().over(w)).where("__k = 1").drop("__k")
    return out


def empty_warehouse(spark, sources):
    wh = Warehouse(spark, new_work_dir(spark, "inc"), namespace=f"i{uuid.uuid4().hex[:8]}_")
    wh.create_layers()
    for spec in SALES_LOADS:
        wh.create_empty("bronze", spec.target, sources[spec.source_name].schema)
    return wh


def gold_rows(wh):
    refresh.publish_silver(wh)
    refresh.publish_gold(wh)
    return {m: sorted(map(tuple, wh.read("gold", m).collect()), key=repr) for m in refresh.GOLD_MODELS}


def test_two_loads_equal_one(spark):
    sources = clean_sources(spark)
    once = empty_warehouse(spark, sources)
    BronzeLoader(once, CursorStore(once), AuditLog(once)).load_all(list(SALES_LOADS), sources)

    twice = empty_warehouse(spark, sources)
    loader = BronzeLoader(twice, CursorStore(twice), AuditLog(twice))
    middle = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    early = {name: df.where(F.col("last_updated") <= middle) for name, df in sources.items()}
    loader.load_all(list(SALES_LOADS), early)
    outcomes = loader.load_all(list(SALES_LOADS), sources)
    assert all(o.rows_extracted > 0 for o in outcomes)

    assert gold_rows(twice) == gold_rows(once)


def test_failing_checks_stop_the_run(spark):
    """One line loses its item code, made up for the test, so at least one check fails."""
    sources = clean_sources(spark)
    lines = sources["invoice2"]
    first = lines.where("invno IS NOT NULL").agg(F.min("id")).first()[0]
    code = F.when(F.col("id") != first, F.coalesce("itemcode", F.lit("X")))
    sources["invoice2"] = lines.withColumn("itemcode", code)

    after = empty_warehouse(spark, sources)
    with pytest.raises(ChecksFailed) as failed:
        refresh.daily_refresh(after, BronzeLoader(after), list(SALES_LOADS), sources)
    failures = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in failed.value.report_rows}
    assert len(failures) == 29 and failures["stg_invoice2", "item_code", "not_null"] == 1
    assert all(after.exists("gold", model) for model in refresh.GOLD_MODELS)

    before = empty_warehouse(spark, sources)
    with pytest.raises(ChecksFailed):
        refresh.daily_refresh(before, BronzeLoader(before), list(SALES_LOADS), sources, check_before_publish=True)
    assert not any(before.exists("gold", model) for model in refresh.GOLD_MODELS)
