"""Reconciliation, replays, tables in parts and balanced ranges, on small rows made up for the test."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.bronze import BronzeLoader, LoadFailed
from ledgerflow.jobs.warehouse_setup import fresh_warehouse
from ledgerflow.parts import PartedTable, restore_parted
from ledgerflow.sales import LoadSpec
from ledgerflow.sources import jdbc
from ledgerflow.sources.ranges import range_number, table_ranges
from ledgerflow.warehouse import Warehouse

COLUMNS = "id bigint, name string, changed timestamp_ntz"
SPEC = LoadSpec("people", "PEOPLE", "id", "changed")


def day(n):
    return dt.datetime(2024, 1, n)


def rows(spark, data, columns=COLUMNS):
    return spark.createDataFrame(data, columns)


@pytest.fixture
def loader(spark):
    return BronzeLoader(fresh_warehouse(spark))


def people(loader):
    return sorted(map(tuple, loader.warehouse.read("bronze", "PEOPLE").select("id", "name").collect()))


# ---------------------------------------------------------------- reconciliation and replay


def test_reconciled_table_equals_its_source(spark, loader):
    loader.load(SPEC, rows(spark, [(1, "same", day(1)), (2, "old", day(2)), (3, "gone", day(3)), (4, "kept", day(4)), (7, None, day(1))]))
    cursor = loader.cursors.get("PEOPLE")
    source = [(1, "same", day(1)), (2, "new", None), (5, "missed", day(1)), (5, "missed", day(1)), (None, "x", day(9))]
    source += [(4, "a", day(4)), (4, "b", day(4)), (6, "a", None), (6, None, None), (7, None, day(1))]
    first = loader.reconcile(SPEC, rows(spark, source))
    assert sorted(tuple(r) for r in first.collect()) == [
        (2, "update"), (3, "delete"), (4, "conflict"), (5, "insert"), (6, "conflict"),
    ]
    assert people(loader) == [(1, "same"), (2, "new"), (4, "kept"), (5, "missed"), (7, None)]
    again = loader.reconcile(SPEC, rows(spark, source))
    assert sorted(tuple(r) for r in again.collect()) == [(4, "conflict"), (6, "conflict")]
    assert loader.cursors.get("PEOPLE") == cursor


def test_a_null_in_another_column_is_another_row(spark, loader):
    columns = "id bigint, a string, b string, changed timestamp_ntz"
    loader.load(SPEC, rows(spark, [(1, "x", None, day(1))], columns))
    actions = loader.reconcile(SPEC, rows(spark, [(1, None, "x", day(1))], columns))
    assert [r["action"] for r in actions.collect()] == ["update"]


def test_replay_loads_late_rows_and_leaves_the_cursor(spark, loader):
    loader.load(SPEC, rows(spark, [(1, "a", day(5))]))
    source = rows(spark, [(1, "newer", day(4)), (2, "late", day(3)), (3, "next", day(6)), (4, "undated", None), (None, "x", day(1))])
    outcome, staged = loader.replay_missed(SPEC, source)
    assert (outcome.rows_loaded, [r["ID"] for r in staged.collect()]) == (1, [2])
    assert people(loader) == [(1, "a"), (2, "late")]
    assert loader.replay_missed(SPEC, source)[0].rows_extracted == 0
    assert loader.cursors.get("PEOPLE") == "2024-01-05 00:00:00"
    with pytest.raises(LoadFailed):
        loader.replay_missed(SPEC, rows(spark, [(8, "a", day(1)), (8, "b", day(1))]))
    assert people(loader) == [(1, "a"), (2, "late")]
    assert [r["status"] for r in loader.audit.table().orderBy("audit_id").collect()] == ["SUCCESS"] * 3 + ["FAILED"]


# ---------------------------------------------------------------- loads in slices


def test_backfill_rewrites_the_target_only_for_slices_that_change_its_rows(spark, loader, monkeypatch):
    versions = []
    replace = Warehouse.replace

    def noted(self, layer, name, df):
        written = replace(self, layer, name, df)
        if name == "PEOPLE":
            versions.append(written)
        return written

    monkeypatch.setattr(Warehouse, "replace", noted)
    loader.warehouse.create_empty("bronze", "PEOPLE", rows(spark, [], f"{COLUMNS}, note string").schema)
    source = [(n, f"p{n}", day(n)) for n in range(1, 8)]
    loader.backfill(SPEC, rows(spark, source), dt.timedelta(days=1))
    assert people(loader) == [(n, f"p{n}") for n in range(1, 8)]
    assert versions == [0, 2]  # the empty target, and the first slice of two days; the other five are appended
    before = loader.warehouse.location("bronze", "PEOPLE")

    source += [(8, "p8", day(8)), (9, "p9", day(9)), (3, "changed", day(10)), (10, "p10", day(11))]
    loader.backfill(SPEC, rows(spark, source), dt.timedelta(days=1))
    expected = [(n, "changed" if n == 3 else f"p{n}") for n in range(1, 11)]
    assert people(loader) == expected
    assert versions == [0, 2, 8, 9]  # a new run leaves the earlier version as it was
    assert spark.read.parquet(before).count() == 7


# ---------------------------------------------------------------- every attempt is audited


@pytest.mark.parametrize("kind", ["load", "load_with_quarantine", "backfill", "replay_missed"])
def test_every_load_audits_a_failing_source_and_creates_its_target(spark, loader, kind):
    def load(source):
        return getattr(loader, kind)(SPEC, source, *(["bad"] if kind == "load_with_quarantine" else []))

    year = 1899 if kind == "replay_missed" else 2024  # a replay takes what is not after the first cursor
    good = rows(spark, [(1, "a", dt.datetime(year, 5, 1)), (2, "b", dt.datetime(year, 5, 2))])
    load(good)
    assert people(loader) == [(1, "a"), (2, "b")]
    broken = good.selectExpr("id + 5 AS id", "name", "CASE WHEN id > 0 THEN raise_error('gone') ELSE changed END AS changed")
    with pytest.raises(LoadFailed):
        load(broken)
    last = loader.audit.table().orderBy(F.desc("audit_id")).first()
    assert (last["status"], last["table_name"], "gone" in last["error_message"]) == ("FAILED", "people", True)


# ---------------------------------------------------------------- tables in parts


def test_load_rewrites_only_touched_parts(spark, loader):
    wh = loader.warehouse
    start = rows(spark, [(1, "a1", day(1)), (2, "a2", day(1)), (3, "b1", day(1)), (4, "c1", day(1)), (5, None, day(1)), (6, "d1", day(1))])
    before = PartedTable.create(wh, "bronze", "PEOPLE", start, "substr(name, 1, 1)").current
    batch = rows(spark, [(2, "b9", day(2)), (6, "e1", day(2)), (7, "f1", day(2))])
    loader.load(SPEC, batch)
    after = PartedTable.find(wh, "bronze", "PEOPLE").current
    assert people(loader) == [(1, "a1"), (2, "b9"), (3, "b1"), (4, "c1"), (5, None), (6, "e1"), (7, "f1")]
    assert {part: count for part, (count, _) in after.items()} == {"a": 1, "b": 2, "c": 1, "none": 1, "e": 1, "f": 1}
    assert {part for part in before if before[part] == after.get(part)} == {"c", "none"}
    loader.load(SPEC, batch)  # nothing is newer than the saved cursor
    assert PartedTable.find(wh, "bronze", "PEOPLE").current == after

    other = Warehouse(spark, wh.root, "restored_")
    restore_parted(other)
    assert other.read("bronze", "PEOPLE").count() == 7


def test_stopped_load_shows_nothing(spark, loader, monkeypatch):
    PartedTable.create(loader.warehouse, "bronze", "PEOPLE", rows(spark, [(1, "a", day(1)), (2, "b", day(1))]), "name")

    def stop(self, parts):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(PartedTable, "_publish", stop)
        loader.load(SPEC, rows(spark, [(1, "b", day(2))]))
    assert people(loader) == [(1, "a"), (2, "b")]
    loader.load(SPEC, rows(spark, [(1, "b", day(2))]))
    assert people(loader) == [(1, "b"), (2, "b")]


# ---------------------------------------------------------------- ranges


def clustered(spark):
    """Dense clusters with wide gaps, one key on a third of the rows, and NULL keys."""
    keys = [*range(-500, 0), *range(10**12, 10**12 + 900), *range(10**18, 10**18 + 3), *[77] * 800, *[None] * 40]
    return spark.createDataFrame([(k, "x", day(1 + n % 5)) for n, k in enumerate(keys)], COLUMNS), keys


def test_ranges_are_balanced_and_cover_every_key_once(spark):
    table, keys = clustered(spark)
    ranges = table_ranges(table, "id")
    known = [k for k in keys if k is not None]
    for key in known:
        assert sum(r.lower <= key <= r.upper for r in ranges[:-1]) == 1
    assert (ranges[-1].lower, ranges[-1].rows) == (None, 40) and len(ranges) <= 33
    assert all(r.rows <= len(known) // 16 or r.lower == r.upper for r in ranges[:-1])
    counts = {r["n"]: r["count"] for r in table.groupBy(range_number("id", ranges).alias("n")).count().collect()}
    assert counts == {0: 40} | {n: r.rows for n, r in enumerate(ranges[:-1], 1)}
    assert table_ranges(table.limit(0), "id") == []


def test_database_batch_is_read_in_ranges(spark, monkeypatch):
    """Spark SQL over a temporary view stands in for the database."""
    table, keys = clustered(spark)
    table.createOrReplaceTempView("people_table")
    queries = []

    def read(spark, url, table, options=None):
        return spark.sql(f"SELECT * FROM {table}")

    def read_parts(spark, url, table, predicates, options):
        queries.extend(predicates)
        return reduce(DataFrame.unionAll, [spark.sql(f"SELECT * FROM {table} WHERE {p}") for p in predicates])

    monkeypatch.setattr(jdbc, "read_table_jdbc", read)
    monkeypatch.setattr(jdbc, "read_by_predicates", read_parts)
    source = jdbc.JdbcTable(spark, "", "people_table", "changed", rows_per_reader=100)
    top = source.highest_cursor("2024-01-01 00:00:00")
    found = source.changes("2024-01-01 00:00:00", str(top))
    expected = [k for n, k in enumerate(keys) if n % 5]
    assert sorted((r["id"] for r in found.collect()), key=str) == sorted(expected, key=str)
    assert 8 < len(queries) <= 34
    queries.clear()
    jdbc.JdbcTable(spark, "", "people_table", "changed").changes("2024-01-01 00:00:00", str(top))
    assert len(queries) == 1
