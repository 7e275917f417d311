"""Undone loads, the order of checks, and reports with known results, on small rows made up for the test."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow import __main__ as command_line
from ledgerflow.bronze import BronzeLoader, LoadFailed
from ledgerflow.control import CheckLog
from ledgerflow.jobs.warehouse_setup import fresh_warehouse
from ledgerflow.operators.quality import Check, ChecksFailed
from ledgerflow.plans import behaviour
from ledgerflow.refresh import check_layers, silver_rows
from ledgerflow.sales import CURSOR_TABLE, LoadSpec
from ledgerflow.trusted import with_failed_checks
from ledgerflow.undo import LoadVersions

SPEC = LoadSpec("people", "PEOPLE", "id", "changed")


def people(spark, data):
    return spark.createDataFrame([(i, name, dt.datetime(2024, 1, d)) for i, name, d in data], "id bigint, name string, changed timestamp_ntz")


def test_undo_takes_back_one_load_after_the_other(spark):
    loader = BronzeLoader(fresh_warehouse(spark))
    versions = LoadVersions(loader.warehouse, ["PEOPLE", CURSOR_TABLE])

    def held():
        return sorted(map(tuple, loader.warehouse.read("bronze", "PEOPLE").select("ID", "NAME").collect()))

    with pytest.raises(LookupError):
        versions.undo()
    loader.load(SPEC, people(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 1)]))
    states = []
    for batch in ([(2, "B", 2), (4, "d", 2)], [(1, "A", 3), (1, "again", 3)], [(3, "C", 4)]):
        states.append((held(), loader.cursors.get("PEOPLE")))
        versions.mark()
        try:
            loader.load(SPEC, people(spark, batch))
        except LoadFailed:
            pass  # the second batch repeats an id
    changes = []
    while states:
        changed = versions.undo("ID", ("PEOPLE",))["PEOPLE"]
        changes.append(sorted((r["ID"], r["action"], r["NAME"]) for r in changed.collect()))
        assert (held(), loader.cursors.get("PEOPLE")) == states.pop()
    assert changes == [[(3, "restore", "c")], [], [(2, "restore", "b"), (4, "remove", None)]]
    assert loader.audit.table().count() == 4
    loader.load(SPEC, people(spark, [(2, "B", 2), (4, "d", 2)]))
    assert held() == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_undone_rows_come_from_one_read_of_each_version(spark):
    warehouse = fresh_warehouse(spark)
    old = [(None, "n", 1), (1, "same", 1), (2, "b", 1), (2, "b", 1), (3, "c", 1), (3, "other", 1), (4, "gone", 1)]
    new = [(None, "m", 2), (1, "same", 1), (2, "B", 2), (3, "c", 1), (5, "e", 2), (5, "E", 2)]
    warehouse.replace("bronze", "PEOPLE", people(spark, old))
    versions = LoadVersions(warehouse, ["PEOPLE"])
    versions.mark()
    warehouse.replace("bronze", "PEOPLE", people(spark, new))
    changed = versions.undo("id", ("PEOPLE",))["PEOPLE"]
    assert changed.columns == ["id", "action", "name", "changed"]
    assert sorted((r["id"], r["action"], r["name"]) for r in changed.collect()) == [
        (2, "restore", "b"), (2, "restore", "b"), (3, "conflict", "c"), (3, "conflict", "other"), (4, "insert", "gone"), (5, "remove", None),
    ]
    plan = changed.select("id", "changed")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange hashpartitioning") == 1


def _models(spark, gold_column):
    customer = spark.createDataFrame([(1, "C1", None)], "customer_id bigint, customer_code string, customer_name string")
    header = spark.createDataFrame([(1, "I1", "C1")], "invoice_id bigint, invoice_no string, customer_code string")
    line = spark.createDataFrame([(1, "I1", "X", 1, 1)], "invoice_line_id bigint, invoice_no string, item_code string, quantity int, amount int")
    item = spark.createDataFrame([(1, "X", "N")], "item_key bigint, item_code string, item_name string")
    fact = line.withColumns({"customer_id": F.lit(1), "item_key": F.lit(1), "amount": gold_column})
    return dict(zip(("stg_customer", "stg_invoice1", "stg_invoice2", "dim_customer", "dim_item", "fact_sales"), (customer, header, line, customer, item, fact)))


def test_silver_is_reported_before_gold_starts(spark):
    reports = []
    with pytest.raises(Exception, match="gold is read"):
        check_layers(_models(spark, F.expr("CAST(raise_error('gold is read') AS int)")), report=reports.append)
    assert [len(r) for r in reports] == [14]
    with pytest.raises(ChecksFailed) as failed:
        check_layers(_models(spark, F.lit(1)), report=reports.append)
    assert [len(r) for r in reports] == [14, 14, 15] and len(failed.value.report_rows) == 29
    assert len(check_layers(_models(spark, F.lit(1)), report_only=True)) == 29


def test_checks_count_the_rows_of_each_model(spark):
    """The daily run takes the silver row counts from there, without reading the views again."""
    models = _models(spark, F.lit(1))
    models["stg_customer"] = models["stg_customer"].unionAll(spark.createDataFrame([(None, None, "x"), (1, "C1", None)], models["stg_customer"].schema))
    models["stg_invoice1"] = models["stg_invoice1"].limit(0)
    report = check_layers(models, report_only=True)
    assert silver_rows(None, report) == {"stg_customer": 3, "stg_invoice1": 0, "stg_invoice2": 1}
    failures = {(r["column_name"], r["check_name"]): r["failures"] for r in report if r["model"] == "stg_customer"}
    assert failures == {("customer_id", "not_null"): 1, ("customer_code", "not_null"): 1, ("customer_name", "not_null"): 2, ("customer_id", "unique"): 1}


def test_check_log_keeps_every_run(spark):
    log = CheckLog(fresh_warehouse(spark))
    report = [{"model": "m", "column_name": "c", "check_name": "unique", "failures": 2, "status": "fail"}]
    assert [log.append(report, {"m": 5}), log.append(report, {"m": 6})] == [1, 2]
    assert sorted((r["run"], r["model_rows"]) for r in log.table().collect()) == [(1, 5), (2, 6)]


@pytest.mark.parametrize("status,options,code", [("fail", [], 1), ("fail", ["--report-only"], 0), ("pass", [], 0)])
def test_failing_check_gives_an_exit_code(spark, monkeypatch, tmp_path, status, options, code):
    report = spark.createDataFrame([("c", 1, status)], "column_name string, failures int, status string")
    monkeypatch.setattr(command_line, "resolve", lambda job: lambda spark, folder: report)
    assert command_line.main(["checks.any", "folder", *options]) == code
    assert command_line.main(["checks.any", "folder", "--out", str(tmp_path / "out"), *options]) == code


def test_rows_are_quarantined_with_all_their_failures(spark):
    rows = spark.createDataFrame([(1, "a", 7), (1, None, 8), (None, "c", None), (2, "d", 7)], "id int, name string, parent int")
    checks = [Check("m", "id", "not_null"), Check("m", "name", "not_null"), Check("m", "id", "unique")]
    checks.append(Check("m", "parent", "relationships", "p", "key"))
    found = with_failed_checks(rows, checks, {"p": spark.createDataFrame([(7,)], "key int")})
    assert sorted((r["name"] or "", [tuple(f) for f in r["failed_checks"]]) for r in found.collect()) == [
        ("", [("name", "not_null"), ("id", "unique"), ("parent", "relationships")]),
        ("a", [("id", "unique")]),
        ("c", [("id", "not_null")]),
        ("d", []),
    ]


def test_item_in_every_basket(spark):
    lines = [(f"I{n}", item) for n in range(40) for item in ("bag", f"item{n // 4}", "bag", None)] + [("I99", "alone"), ("I98", "")]
    found = behaviour.items_bought_together(spark.createDataFrame(lines, "invoice_no string, item_code string"))
    expected = {("bag", f"item{k}", 4, 40, 4, 4 * 42 / 160) for k in range(10)}
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_are_counted_by_number_and_ordered_by_code(spark):
    codes = ["b", "B", "", "é", "10", "9", "😀", "\uffee"]
    lines = [(number, code) for number in ("I1", "I2", None, None) for code in [*codes, None, "b"]] + [("I3", "b"), ("I3", "rare")]
    found = behaviour.items_bought_together(spark.createDataFrame(lines, "invoice_no string, item_code string"))
    pairs = {(r["item_a"], r["item_b"]): r["baskets"] for r in found.collect()}
    assert pairs == {(a, b): 2 for a in codes for b in codes if a < b} and found.count() == 28
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[a#\d+L, b#\d+L\], \[a#\d+L, b#\d+L, count\(1\) AS baskets#\d+L\]", plan)


def test_retention_counts_each_customer_once_a_month(spark):
    days = [("A", "2024-01-31"), ("A", "2024-01-02"), ("A", "2024-03-01"), ("B", "2024-01-05"), ("", "2024-03-09"), (None, "2024-01-01"), ("C", None)]
    lines = spark.createDataFrame(days, "customer_code string, day string").select("customer_code", F.to_date("day").alias("invoice_date"))
    found = sorted((str(r["cohort_month"]), *r[1:]) for r in behaviour.customer_retention(lines).collect())
    assert found == [("2024-01-01", 0, 2, 2), ("2024-01-01", 2, 1, 2), ("2024-03-01", 0, 1, 1)]
