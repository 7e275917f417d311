"""Queries without exact reference SQL, checked against brute-force results."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder
from ledgerflow.jobs import diagnostics, loads, models, reports, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    return folder(request.param)


def test_source_profile_within_five_percent(spark, where):
    rows = diagnostics.source_profile(spark, where).collect()
    assert len(rows) == 6 + 6 + 12
    for r in rows:
        df = spark.read.parquet(os.path.join(where, f"{r['table_name']}.parquet"))
        exact = df.agg(F.count_distinct(r["column_name"]), F.count_if(F.col(r["column_name"]).isNull()), F.count(F.lit(1))).collect()[0]
        assert r["nulls"] == exact[1] and r["rows"] == exact[2]
        assert abs(r["approx_distinct"] - exact[0]) <= 0.05 * exact[0], r


def test_distinct_buyers_within_five_percent(spark, where):
    stg1 = models.stg_invoice1(spark, where)
    exact = {
        r[0]: r[1]
        for r in stg1.where("invoice_date IS NOT NULL AND customer_code IS NOT NULL")
        .groupBy("invoice_date").agg(F.count_distinct("customer_code")).collect()
    }
    got = {r[0]: r[1] for r in reports.approx_distinct_buyers_daily(spark, where).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_hold_a_near_position(spark, where):
    amounts = sorted(r[0] for r in models.fact_sales(spark, where).where("amount IS NOT NULL").select("amount").collect())
    n = len(amounts)
    for r in reports.approx_amount_quantiles(spark, where).collect():
        positions = [i + 1 for i, a in enumerate(amounts) if a == r["amount"]]
        assert positions, r
        assert min(abs(p - r["q"] * n) for p in positions) <= 0.01 * n + 1, r


def test_frequent_items_bounds(spark, where):
    lines = models.stg_invoice2(spark, where).where("item_code IS NOT NULL")
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("item_code").count().collect()}
    got = {r[0]: r[1] for r in reports.approx_item_frequency(spark, where).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= got.keys()
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_ordered_changes_positions(spark, where):
    df = loads.ordered_header_changes(spark, where)
    rows = df.collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
    by_time = {}
    for r in rows:
        by_time.setdefault(r["last_updated"], []).append(r["position"])
    ordered = sorted(by_time)
    start = 1
    for t in ordered:
        ps = sorted(by_time[t])
        assert ps == list(range(start, start + len(ps)))
        start += len(ps)


def test_ingestion_stamp_is_one_instant(spark, where):
    # Spark returns TIMESTAMP values as local wall-clock times.
    start = datetime.now().replace(microsecond=0)
    df = loads.stamped_line_batch(spark, where)
    stamps = {r[0] for r in df.select("_ingested_at").distinct().collect()}
    assert len(stamps) <= 1
    assert df.count() == loads.incremental_line_scan(spark, where).count()
    if stamps:
        assert stamps.pop() >= start


def test_bootstrap_target_shape(spark, where):
    df = loads.bootstrap_line_target(spark, where)
    assert df.count() == 0
    assert df.columns[-1] == "_INGESTED_AT" and df.columns[0] == "ID"
    assert dict(df.dtypes)["_INGESTED_AT"] == "timestamp"


def test_streaming_ingest_equals_latest_per_id(spark, where):
    src = spark.read.parquet(os.path.join(where, "invoice_line.parquet")).where("id IS NOT NULL")
    got = streams.streaming_line_ingest(spark, where)
    assert got.count() == src.select("id").distinct().count()
    newest = src.groupBy("id").agg(F.max("last_updated").alias("m"))
    check = got.join(newest, "id").where(~F.col("last_updated").eqNullSafe(F.col("m")))
    assert check.count() == 0


def test_audit_rows_continue_the_sequence(spark, where):
    audit = spark.read.parquet(os.path.join(where, "load_audit.parquet"))
    top = audit.agg(F.max("audit_id")).collect()[0][0]
    rows = sorted(loads.load_audit_append(spark, where).collect(), key=lambda r: r["audit_id"])
    assert [r["audit_id"] for r in rows] == list(range(top + 1, top + 1 + len(rows)))
    assert all(r["start_time"] <= r["end_time"] for r in rows)
    for r in rows:
        if r["status"] == "FAILED":
            assert "primary keys" in r["error_message"]
        else:
            assert r["error_message"] is None


def test_daily_refresh_runs_through_on_a_clean_batch(spark, tmp_path_factory):
    """Copy the sf0.01 tables with the repeated line ids removed, so the load succeeds."""
    src = folder("sf0.01")
    out = str(tmp_path_factory.mktemp(f"clean-{uuid.uuid4().hex[:6]}"))
    for name in ["customer_master", "invoice_header", "bronze_customer", "bronze_invoice_header",
                 "bronze_invoice_line", "load_cursor", "load_audit"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(src, "invoice_line.parquet"))
    w = Window.partitionBy("id").orderBy(F.col("last_updated").desc_nulls_last())
    lines.where("id IS NOT NULL").withColumn("k", F.row_number().over(w)).where("k = 1").drop("k").write.parquet(
        os.path.join(out, "invoice_line.parquet")
    )
    from ledgerflow.jobs import refresh

    rows = refresh.daily_refresh(spark, out).collect()
    assert len(rows) == 29
    assert [r["model"] for r in rows[:14]] == ["stg_customer"] * 4 + ["stg_invoice1"] * 4 + ["stg_invoice2"] * 6
    assert {r["check_name"] for r in rows} == {"not_null", "unique", "relationships"}
