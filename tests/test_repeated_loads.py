"""Loads over time: changed columns, quarantine, turns of two loaders, failing sources."""

import datetime as dt

import pytest

from ledgerflow.bronze import BronzeLoader, LoadFailed
from ledgerflow.jobs.warehouse_setup import fresh_warehouse
from ledgerflow.plans.diagnostics import approx_distinct
from ledgerflow.sales import LoadSpec
from ledgerflow.streaming.ingest import read_file_stream


def day(n):
    return dt.datetime(2024, 1, n)


def rows(spark, data, columns="id bigint, name string, changed timestamp_ntz"):
    return spark.createDataFrame(data, columns)


@pytest.fixture
def loader(spark):
    return BronzeLoader(fresh_warehouse(spark))


@pytest.fixture
def spec():
    return LoadSpec("people", "PEOPLE", "id", "changed")


def people(loader):
    return sorted(map(tuple, loader.warehouse.read("bronze", "PEOPLE").select("ID", "NAME").collect()))


def test_missing_target_is_created_and_dropped_column_keeps_values(spark, loader, spec):
    loader.load(spec, rows(spark, [(1, "a", day(1)), (2, "b", day(1))]))
    loader.load(spec, rows(spark, [(1, day(2))], "id bigint, changed timestamp_ntz"))
    assert people(loader) == [(1, "a"), (2, "b")]


def test_extra_column_fails_and_is_audited(spark, loader, spec):
    loader.load(spec, rows(spark, [(1, "a", day(1))]))
    wider = rows(spark, [(1, "z", day(2), 5)], "id bigint, name string, changed timestamp_ntz, extra int")
    with pytest.raises(LoadFailed):
        loader.load(spec, wider)
    assert people(loader) == [(1, "a")]
    assert [r["status"] for r in loader.audit.table().orderBy("audit_id").collect()] == ["SUCCESS", "FAILED"]


def test_failing_source_is_audited(spark, loader, spec):
    broken = rows(spark, [(1, "a", day(1))]).selectExpr("id", "name", "CASE WHEN id = 1 THEN raise_error('gone') ELSE changed END AS changed")
    with pytest.raises(LoadFailed):
        loader.load(spec, broken)
    assert [(r["status"], "gone" in r["error_message"]) for r in loader.audit.table().collect()] == [("FAILED", True)]


def test_quarantine_keeps_earlier_batches(spark, loader, spec):
    loader.load(spec, rows(spark, [(9, "z", day(1))]))
    loader.load_with_quarantine(spec, rows(spark, [(None, "a", day(2)), (1, "b", day(2))]), "bad")
    _, held = loader.load_with_quarantine(spec, rows(spark, [(None, "c", day(3)), (2, "d", day(3))]), "bad")
    assert sorted(r["name"] for r in held.collect()) == ["a", "c"]
    loader.cursors.save("PEOPLE", "changed", "2024-01-02 00:00:00")
    _, held = loader.load_with_quarantine(spec, rows(spark, [(None, "c", day(3)), (2, "d", day(3))]), "bad")
    assert sorted(r["name"] for r in held.collect()) == ["a", "c"]


def test_two_loaders_take_turns(spark, loader, spec):
    other = BronzeLoader(loader.warehouse)
    loader.load(spec, rows(spark, [(1, "a", day(1))]))
    other.load(spec, rows(spark, [(2, "b", day(6))]))
    loader.load(spec, rows(spark, [(3, "c", day(3))]))
    assert loader.cursors.get("PEOPLE") == "2024-01-06 00:00:00"
    ids = [r["audit_id"] for r in loader.audit.table().collect()]
    assert len(ids) == len(set(ids)) == 3


def test_zoned_cursor_uses_the_session_clock(spark, loader, spec, monkeypatch):
    import time

    zoned = rows(spark, [(1, "a", day(5))]).selectExpr("id", "name", "CAST(changed AS timestamp) AS changed")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert loader.load(spec, zoned).rows_loaded == 1
    finally:
        monkeypatch.undo()
        time.tzset()
    assert loader.cursors.get("PEOPLE") == "2024-01-05 00:00:00"


def test_append_leaves_a_sibling_folder_alone(spark, loader):
    sibling = loader.warehouse.root + "2/table"
    rows(spark, [(1, "a", day(1))]).write.parquet(sibling)
    loader.warehouse.attach("bronze", "OUTSIDE", sibling)
    loader.warehouse.append("bronze", "OUTSIDE", rows(spark, [(2, "b", day(1))]))
    assert loader.warehouse.read("bronze", "OUTSIDE").count() == 2 and spark.read.parquet(sibling).count() == 1


def test_distinct_estimate_counts_blank_text(spark):
    assert spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string").agg(approx_distinct("c")).first()[0] == 3


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_folder_of_part_files(spark, tmp_path, parts):
    spark.range(30).repartition(parts).write.parquet(str(tmp_path / "in" / "numbers.parquet"))
    stream = read_file_stream(spark, str(tmp_path / "in"), "numbers")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True)
    query.start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30
