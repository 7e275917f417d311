"""Bronze loads over several runs, a stop between upsert and cursor, and replays."""

import uuid
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.bronze import BronzeLoader, LoadFailed, load_snapshot_then_increment
from ledgerflow.control import AuditLog, CursorStore
from ledgerflow.sales import LoadSpec
from ledgerflow.session import new_work_dir
from ledgerflow.warehouse import Warehouse

SCHEMA = "id bigint, name string, last_updated timestamp_ntz"
SPEC = LoadSpec("things", "THINGS")
T1, T2, T3, T4 = (datetime(2024, 1, d, 8, 0, 0, 250000 if d == 2 else 0) for d in (1, 2, 3, 4))


def new_warehouse(spark, with_target=True) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"), namespace=f"t{uuid.uuid4().hex[:8]}_")
    wh.create_layers()
    if with_target:
        wh.create_empty("bronze", "THINGS", spark.createDataFrame([], SCHEMA).schema)
    return wh


def loader_for(wh, hook=None) -> BronzeLoader:
    return BronzeLoader(wh, CursorStore(wh), AuditLog(wh), hook)


def bronze(wh):
    return sorted(tuple(r) for r in wh.read("bronze", "THINGS").collect())


def test_five_runs(spark):
    wh = new_warehouse(spark)
    loader = loader_for(wh)
    src = [(1, "a", T1), (2, "b", T2), (9, "undated", None)]
    out = loader.load(SPEC, spark.createDataFrame(src, SCHEMA))
    assert (out.rows_extracted, out.rows_loaded) == (2, 2)
    assert [r[0] for r in bronze(wh)] == [1, 2]
    assert loader.cursors.get("THINGS") == "2024-01-02 08:00:00.250000"

    out = loader.load(SPEC, spark.createDataFrame(src, SCHEMA))
    assert (out.rows_extracted, out.rows_loaded, out.status) == (0, 0, "SUCCESS")

    src = [(1, "a2", T3), (2, "b", T2), (3, "c", T3), (9, "undated", None)]
    out = loader.load(SPEC, spark.createDataFrame(src, SCHEMA))
    assert (out.rows_extracted, out.rows_loaded) == (2, 2)
    assert bronze(wh) == [(1, "a2", T3), (2, "b", T2), (3, "c", T3)]
    assert loader.cursors.get("THINGS") == "2024-01-03 08:00:00"

    # a late row at the saved cursor is missed; a delete does not propagate
    src = [(1, "a2", T3), (3, "c", T3), (4, "late", T3)]
    out = loader.load(SPEC, spark.createDataFrame(src, SCHEMA))
    assert out.rows_extracted == 0
    assert [r[0] for r in bronze(wh)] == [1, 2, 3]

    src = src + [(5, "e", T4), (5, "e2", T4)]
    with pytest.raises(LoadFailed) as failure:
        loader.load(SPEC, spark.createDataFrame(src, SCHEMA))
    assert failure.value.outcomes[0].messages == ["1 duplicate primary keys found in things"]
    assert [r[0] for r in bronze(wh)] == [1, 2, 3]
    assert loader.cursors.get("THINGS") == "2024-01-03 08:00:00"
    audit = loader.audit.table().orderBy("audit_id").collect()
    assert [r["status"] for r in audit] == ["SUCCESS"] * 4 + ["FAILED"]
    assert [r["table_name"] for r in audit] == ["THINGS"] * 4 + ["things"]
    assert [r["audit_id"] for r in audit] == [1, 2, 3, 4, 5]
    assert audit[-1]["rows_extracted"] == 2 and audit[-1]["rows_loaded"] == 0
    assert "duplicate primary keys" in audit[-1]["error_message"]


class Stop(BaseException):
    """A stop of the job, made up for the test."""


def test_stop_between_upsert_and_cursor_then_rerun(spark):
    src = spark.createDataFrame([(1, "a", T1), (2, "b", T2)], SCHEMA)
    plain = new_warehouse(spark)
    loader_for(plain).load(SPEC, src)

    def stop(step, target):
        if step == "upserted":
            raise Stop()

    wh = new_warehouse(spark)
    loader = loader_for(wh, stop)
    with pytest.raises(Stop):
        loader.load(SPEC, src)
    assert loader.cursors.get("THINGS") is None
    assert loader.audit.table().count() == 0
    loader.hook = lambda step, target: None
    loader.load(SPEC, src)
    assert bronze(wh) == bronze(plain)
    assert loader.cursors.get("THINGS") == CursorStore(plain).get("THINGS")


def test_stop_before_upsert_leaves_target(spark):
    wh = new_warehouse(spark)

    def stop(step, target):
        if step == "staged":
            raise Stop()

    with pytest.raises(Stop):
        loader_for(wh, stop).load(SPEC, spark.createDataFrame([(1, "a", T1)], SCHEMA))
    assert bronze(wh) == []


def test_upsert_keeps_target_only_columns(spark):
    from ledgerflow.operators.upsert import keyed_upsert

    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "other")], "ID bigint, NAME string, NOTE string")
    batch = spark.createDataFrame([(1, None), (3, "c")], "id bigint, name string")
    got = sorted(tuple(r) for r in keyed_upsert(target, batch, "id").collect())
    assert got == [(1, None, "keep"), (2, "b", "other"), (3, "c", None)]
    with pytest.raises(ValueError):
        keyed_upsert(target, spark.createDataFrame([(1, "x")], "id bigint, extra string"), "id")


def test_standalone_first_load_keeps_repeats_and_stamps(spark):
    wh = new_warehouse(spark, with_target=False)
    src = spark.createDataFrame(
        [(1, "a", T1, T1), (1, "a", T1, T1), (2, "b", None, None)],
        "id bigint, name string, last_updated timestamp_ntz, updated_at timestamp_ntz",
    )
    out = load_snapshot_then_increment(wh, [SPEC], {"things": src})
    assert (out[0].rows_loaded, out[0].last_value) == (3, "2024-01-01 08:00:00")
    table = wh.read("bronze", "THINGS")
    assert table.columns == ["ID", "NAME", "LAST_UPDATED", "UPDATED_AT", "_INGESTED_AT"]
    assert table.count() == 3
    assert table.select("_INGESTED_AT").distinct().count() == 1
    later = spark.createDataFrame(
        [(2, "b2", T2, T2)], "id bigint, name string, last_updated timestamp_ntz, updated_at timestamp_ntz"
    )
    out = load_snapshot_then_increment(wh, [SPEC], {"things": src.unionByName(later)})
    assert out[0].rows_loaded == 1
    assert sorted(r["NAME"] for r in wh.read("bronze", "THINGS").collect()) == ["a", "a", "b2"]


rows_strategy = st.lists(
    st.tuples(st.integers(1, 12), st.sampled_from(["p", "q", "r"]), st.integers(0, 20)), min_size=1, max_size=20,
    unique_by=lambda r: r[0],
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_slices_equal_one_load_and_replay_changes_nothing(spark, rows):
    base = datetime(2024, 1, 1)
    data = [(i, n, base + timedelta(days=d)) for i, n, d in rows]
    src = spark.createDataFrame(data, SCHEMA)
    once = new_warehouse(spark)
    loader = loader_for(once)
    loader.load(SPEC, src)
    first = bronze(once)
    loader.load(SPEC, src)
    assert bronze(once) == first
    sliced = new_warehouse(spark)
    loader_for(sliced).backfill(SPEC, src, timedelta(days=3))
    assert bronze(sliced) == first
