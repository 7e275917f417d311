"""Lookups that split hot keys return exactly what a plain join returns."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup


@pytest.fixture(scope="module")
def sides(spark):
    # One key holds a third of the rows, some keys miss, some rows have no key.
    keys = ["HOT"] * 30 + [f"K{i % 40}" for i in range(50)] + [None] * 10 + ["MISS"] * 5
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, code string")
    dim = spark.createDataFrame([("HOT", 1)] + [(f"K{i}", i + 10) for i in range(40)], "dim_code string, dim_key long")
    return left, dim


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_rows", [None, 2, 20, 1000])
def test_split_lookup_equals_plain_join(spark, sides, how, hot_rows):
    left, dim = sides
    got = sorted(map(tuple, lookup(left, dim, "code", "dim_code", how, hot_rows=hot_rows).collect()), key=repr)
    want = sorted(map(tuple, left.join(dim, F.col("code") == F.col("dim_code"), how).collect()), key=repr)
    assert got == want


def test_hot_keys_take_the_broadcast_path(spark, sides):
    left, dim = sides
    plan = lookup(left, dim, "code", "dim_code", "left", hot_rows=20)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_split_lookup_reads_the_rows_once(spark, sides, tmp_path):
    left, dim = sides
    left.write.parquet(str(tmp_path / "rows"))
    left = spark.read.parquet(str(tmp_path / "rows"))
    plan = lookup(left, dim, "code", "dim_code", "left", hot_rows=20)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    # The shuffled join is keyed by more than the code, so rows without one spread.
    assert "hashpartitioning(__left_match" in plan or "BroadcastHashJoin [__left_match" in plan


def test_rows_without_a_key_are_split_too(spark):
    left = spark.createDataFrame([(i, None if i % 3 else "A") for i in range(60)], "row_id long, code string")
    dim = spark.createDataFrame([("A", 1), (None, 2)], "dim_code string, dim_key long")
    rows = lookup(left, dim, "code", "dim_code", "left", hot_rows=30).collect()
    assert sorted((r["row_id"], r["dim_key"]) for r in rows) == [(i, None if i % 3 else 1) for i in range(60)]


def test_fact_is_the_same_with_hot_keys_split(spark):
    """One walk-in code on a third of the headers and one item on every line, made up for the test."""
    from datetime import datetime

    from ledgerflow.jobs.models import SalesStar
    from ledgerflow.plans import gold

    t = datetime(2024, 1, 1)
    customers = spark.createDataFrame(
        [(i, f"C{i}", f"n{i}", "a", t) for i in range(50)] + [(999, "CASH", "cash", "a", t)],
        "id bigint, custcode string, custname string, address string, last_updated timestamp_ntz",
    )
    headers = spark.createDataFrame(
        [(i, f"INV{i}", "CASH" if i % 3 == 0 else (None if i % 7 == 0 else f"C{i % 60}"), "2024-01-02", t) for i in range(900)],
        "id bigint, invno string, custcode string, date string, last_updated timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(i, f"INV{i // 2}", "IT1" if i % 4 else None, "1", "x", None, None, None, None, "2024-01-02", t) for i in range(1800)],
        "id bigint, invno string, itemcode string, barcodeno string, itemname string, qty decimal(18,2), "
        "unitprice decimal(18,2), discount decimal(18,2), amount decimal(18,2), date string, last_updated timestamp_ntz",
    )
    star = SalesStar(customers, headers, lines)
    args = (star.stg_invoice2(), star.stg_invoice1(), star.dim_customer(), star.dim_item())
    split = sorted(map(tuple, gold.fact_sales(*args, hot_rows=100).collect()), key=repr)
    plain = sorted(map(tuple, gold.fact_sales(*args, hot_rows=None).collect()), key=repr)
    assert split == plain and len(split) == 1800
