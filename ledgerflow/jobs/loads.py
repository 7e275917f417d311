"""Bronze load jobs over a snapshot folder.

Each job opens a working warehouse (see :mod:`ledgerflow.jobs.warehouse_setup`),
runs the load against the folder's sources, and returns what the load
produced: the new bronze table, the appended audit rows or the cursors.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.bronze import (
    LAYER,
    BronzeLoader,
    LoadFailed,
    apply_batch,
    bootstrap_target,
    copy_in_ranges,
    load_snapshot_then_increment,
    stage_batch,
    stage_table_name,
)
from ledgerflow.control import saved_cursor_or_initial
from ledgerflow.functions.dates import parse_date_sql
from ledgerflow.operators.columns import fold_columns, ingestion_stamp
from ledgerflow.operators.upsert import keyed_upsert
from ledgerflow.parts import PartedTable
from ledgerflow.sales import SALES_LOADS, SNAPSHOT_CURSOR_TABLE, spec_for
from ledgerflow.sources.files import TableFolder
from ledgerflow.sources.scans import incremental_scan, ordered_changes
from ledgerflow.jobs.warehouse_setup import control_of, fresh_warehouse, open_snapshot, sources_of

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _loader(spark: SparkSession, folder: str, hook=None) -> BronzeLoader:
    wh = open_snapshot(spark, folder)
    cursors, audit = control_of(wh)
    return BronzeLoader(wh, cursors, audit, hook)


def _run_all(spark: SparkSession, folder: str) -> tuple[BronzeLoader, list, int]:
    loader = _loader(spark, folder)
    top = loader.audit.table().agg(F.max("audit_id")).collect()[0][0] or 0
    try:
        outcomes = loader.load_all(list(SALES_LOADS), sources_of(spark, folder))
    except LoadFailed as failure:
        outcomes = failure.outcomes
    return loader, outcomes, int(top)


def _batch(spark: SparkSession, folder: str, target: str) -> DataFrame:
    spec = spec_for(target)
    tables = TableFolder(spark, folder)
    after = saved_cursor_or_initial(tables.read(SNAPSHOT_CURSOR_TABLE), target)
    return incremental_scan(tables.read(spec.source_table), spec.cursor, after)


# ------------------------------------------------------------------ daily load


def bronze_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attempted table: table_name, rows_extracted, rows_loaded, status."""
    _, outcomes, _ = _run_all(spark, folder)
    rows = [(o.audit_table_name, o.rows_extracted, o.rows_loaded, o.status) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def _load_one(spark: SparkSession, folder: str, target: str) -> DataFrame:
    loader = _loader(spark, folder)
    spec = spec_for(target)
    try:
        loader.load(spec, sources_of(spark, folder)[spec.source_name])
    except LoadFailed:
        pass  # a failed gate leaves the target as it was
    return loader.warehouse.read(LAYER, target)


def bronze_load_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "CUSTOMER")


def bronze_load_invoice_header(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "INVOICE1")


def bronze_load_invoice_line(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "INVOICE2")


def saved_cursor_after_load(spark: SparkSession, folder: str) -> DataFrame:
    loader, _, _ = _run_all(spark, folder)
    return loader.cursors.table().select("table_name", "watermark_column", "last_watermark_value")


def load_audit_append(spark: SparkSession, folder: str) -> DataFrame:
    loader, _, top = _run_all(spark, folder)
    return loader.audit.table().where(F.col("audit_id") > top)


class _Stop(BaseException):
    """A hard stop of the job (made up here to replay a crash)."""


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the header load right after its upsert, then rerun it from the saved cursor."""

    def stop_after_upsert(step: str, target: str) -> None:
        if step == "upserted":
            raise _Stop()

    loader = _loader(spark, folder, hook=stop_after_upsert)
    spec = spec_for("INVOICE1")
    source = sources_of(spark, folder)[spec.source_name]
    try:
        loader.load(spec, source)
    except _Stop:
        pass
    except LoadFailed:
        return loader.warehouse.read(LAYER, spec.target)
    loader.hook = lambda step, target: None
    try:
        loader.load(spec, source)
    except LoadFailed:
        pass
    return loader.warehouse.read(LAYER, spec.target)


def lookback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Header load re-reading three days before the saved cursor."""
    loader = _loader(spark, folder)
    spec = spec_for("INVOICE1")
    try:
        loader.load(spec, sources_of(spark, folder)[spec.source_name], lookback=timedelta(days=3))
    except LoadFailed:
        pass
    return loader.warehouse.read(LAYER, spec.target)


def backfill_in_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-up of invoice headers into an empty target in seven-day slices."""
    wh = fresh_warehouse(spark)
    wh.create_layers()
    spec = spec_for("INVOICE1")
    source = sources_of(spark, folder)[spec.source_name]
    wh.create_empty(LAYER, spec.target, source.schema)
    cursors, audit = control_of(wh)
    loader = BronzeLoader(wh, cursors, audit)
    try:
        loader.backfill(spec, source, timedelta(days=7))
    except LoadFailed:
        pass
    return wh.read(LAYER, spec.target)


LINE_MONTH = f"date_format({parse_date_sql('`date`')}, 'yyyy-MM')"


def upsert_touched_months(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported line changes into bronze lines kept by month of their date; one row per month."""
    wh = open_snapshot(spark, folder)
    loader = BronzeLoader(wh, *control_of(wh))
    spec = spec_for("INVOICE2")
    lines = wh.read(LAYER, spec.target)
    wh.spark.sql(f"DROP TABLE {wh.qualified(LAYER, spec.target)}")  # the entry only; the folder's files stay
    before = PartedTable.create(wh, LAYER, spec.target, lines, LINE_MONTH).current
    try:
        loader.load(spec, TableFolder(spark, folder).read("line_changes"))
    except LoadFailed:
        pass  # a failed gate leaves every month as it was
    after = PartedTable.find(wh, LAYER, spec.target).current
    months = [(month, after.get(month, (0, ""))[0], before.get(month) != after.get(month)) for month in before | after]
    months = spark.createDataFrame(months, "month string, rows bigint, rewritten boolean")
    return months.select(F.try_to_date("month", "yyyy-MM").alias("month"), "rows", "rewritten")


def parallel_source_copy(spark: SparkSession, folder: str) -> DataFrame:
    """First copy of each source table in balanced id ranges; one row per table about the copy and its ranges."""
    wh = fresh_warehouse(spark)
    copies = [copy_in_ranges(wh, TableFolder(spark, folder).read(spec.source_table), spec.source_table, spec.key) for spec in SALES_LOADS]
    return reduce(DataFrame.unionAll, copies)


def quarantine_bad_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined invoice line rows (NULL or repeated ids) of the pending batch."""
    loader = _loader(spark, folder)
    spec = spec_for("INVOICE2")
    _, quarantined = loader.load_with_quarantine(spec, sources_of(spark, folder)[spec.source_name], "invoice2_quarantine")
    return quarantined


# ------------------------------------------------------------------ steps


def apply_header_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and upsert the header batch without a gate; report rows staged."""
    loader = _loader(spark, folder)
    batch = _batch(spark, folder, "INVOICE1")
    rows = 0
    if not batch.isEmpty():
        staged, staged_rows = stage_batch(loader.warehouse, "INVOICE1", batch)
        rows = apply_batch(loader.warehouse, "INVOICE1", staged, "id", staged_rows)
    return spark.createDataFrame([("INVOICE1", rows)], "target_table string, rows_loaded bigint")


def stage_header_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the INVOICE1 stage table with the pending batch; report its row count."""
    wh = open_snapshot(spark, folder)
    _, rows = stage_batch(wh, "INVOICE1", _batch(spark, folder, "INVOICE1"))
    name = stage_table_name("INVOICE1")
    return spark.createDataFrame([(name, rows)], "stage_table string, rows bigint")


def keyed_header_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending header batch into bronze by id and publish it as the new bronze table."""
    wh = open_snapshot(spark, folder)
    batch = _batch(spark, folder, "INVOICE1")
    merged = keyed_upsert(wh.read(LAYER, "INVOICE1"), batch, "id", batch_rows=batch.count())
    wh.replace(LAYER, "INVOICE1", merged)
    return wh.read(LAYER, "INVOICE1")


def bootstrap_line_target(spark: SparkSession, folder: str) -> DataFrame:
    """Create the empty INVOICE2 target shaped like the stamped batch in a fresh warehouse."""
    wh = fresh_warehouse(spark)
    source = TableFolder(spark, folder).read("invoice_line")
    stamped = fold_columns(ingestion_stamp(source.limit(0), None, "_ingested_at"), "upper")
    bootstrap_target(wh, "INVOICE2", stamped)
    return wh.read(LAYER, "INVOICE2")


def standalone_load(spark: SparkSession, folder: str) -> DataFrame:
    """First standalone load into an empty warehouse: one row per target."""
    wh = fresh_warehouse(spark)
    results = load_snapshot_then_increment(wh, list(SALES_LOADS), sources_of(spark, folder))
    rows = [(r.target, r.rows_loaded, r.last_value, r.load_type) for r in results]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, last_value string, load_type string")


def layer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve layer bronze, name INVOICE1 to its table and read it."""
    return open_snapshot(spark, folder, with_control=False).read("bronze", "INVOICE1")


# ------------------------------------------------------------------ scans


def incremental_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder, "INVOICE2")


def snapshot_customer_scan(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("customer_master")


def ordered_header_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_changes(_batch(spark, folder, "INVOICE1"), "last_updated", "position")


def folded_customer_columns(spark: SparkSession, folder: str) -> DataFrame:
    return fold_columns(TableFolder(spark, folder).read("customer_master"), "upper")


def stamped_line_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingestion_stamp(_batch(spark, folder, "INVOICE2"), None, "_ingested_at")


# ------------------------------------------------------------------ batch summaries


def _pending_batches(spark: SparkSession, folder: str) -> list[tuple]:
    tables = TableFolder(spark, folder)
    cursors = tables.read(SNAPSHOT_CURSOR_TABLE)
    out = []
    for spec in SALES_LOADS:
        after = saved_cursor_or_initial(cursors, spec.target)
        out.append((spec, incremental_scan(tables.read(spec.source_table), spec.cursor, after)))
    return out


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: batch rows, emptiness and highest cursor of the pending change batch."""
    parts = [
        batch.agg(
            F.lit(spec.target).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("rows"),
            (F.count(F.lit(1)) == 0).alias("is_empty"),
            F.max(spec.cursor).alias("max_cursor"),
        )
        for spec, batch in _pending_batches(spark, folder)
    ]
    return reduce(DataFrame.unionByName, parts)


def key_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: the key gate of its pending change batch."""
    from ledgerflow.operators.quality import key_gate

    parts = [key_gate(batch, spec.key, spec.source_name) for spec, batch in _pending_batches(spark, folder)]
    return reduce(DataFrame.unionByName, parts)
