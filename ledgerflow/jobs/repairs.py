"""Jobs that repair the bronze tables of a snapshot folder where daily loads leave gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.bronze import LAYER, BronzeLoader, LoadFailed, stage_table_name
from ledgerflow.jobs.warehouse_setup import control_of, open_snapshot, sources_of
from ledgerflow.sales import SALES_LOADS


def reconcile_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Make every bronze table equal to its source; returns what each id needed."""
    loader = BronzeLoader(open_snapshot(spark, folder))
    sources = sources_of(spark, folder)
    actions = [
        loader.reconcile(spec, sources[spec.source_name]).select(F.lit(spec.target).alias("table_name"), "id", "action")
        for spec in SALES_LOADS
    ]
    return reduce(DataFrame.unionAll, actions)


def late_change_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rows that arrived behind the saved cursors; stops at the first table that fails the gate."""
    warehouse = open_snapshot(spark, folder)
    loader = BronzeLoader(warehouse, *control_of(warehouse))
    sources = sources_of(spark, folder)
    replayed = []
    for spec in SALES_LOADS:
        try:
            loader.replay_missed(spec, sources[spec.source_name])
            loaded = True
        except LoadFailed:
            loaded = False
        rows = warehouse.read(LAYER, stage_table_name(spec.target)).select(
            F.lit(spec.target).alias("table_name"), F.col("ID").alias("id"), F.col("LAST_UPDATED").alias("last_updated"),
            F.lit(loaded).alias("loaded"), F.lit(loader.cursors.get(spec.target)).cast("string").alias("saved_cursor"),
        )
        replayed.append(rows)
        if not loaded:
            break
    return reduce(DataFrame.unionAll, replayed)
