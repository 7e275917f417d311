"""Models, gate and checks on small hand-made rows covering the edge cases."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgerflow.jobs.models import SalesStar
from ledgerflow.operators.quality import evaluate_gate, key_gate
from ledgerflow.operators import duplicate_values, unique_failures
from ledgerflow.plans.checks import full_report

CUSTOMER = "id bigint, custcode string, custname string, address string, last_updated timestamp_ntz"
HEADER = "id bigint, invno string, custcode string, date string, last_updated timestamp_ntz"
LINE = (
    "id bigint, invno string, itemcode string, barcodeno string, itemname string, qty decimal(18,2), "
    "unitprice decimal(18,2), discount decimal(18,2), amount decimal(18,2), date string, last_updated timestamp_ntz"
)


def ts(day: str) -> datetime:
    return datetime.fromisoformat(day)


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame(
        [
            (1, " C1 ", " acme ", "1 Main St", ts("2024-01-01")),
            (2, "C1", "Acme Ltd", " 2 Main St ", ts("2024-01-02")),
            (3, "C2", "bolt", None, ts("2024-01-01")),
            (4, "C2", "bolt two", None, ts("2024-01-01")),
            (5, None, "ghost", "x", ts("2024-01-01")),
            (6, "  ", "blank", "x", ts("2024-01-01")),
            (7, "C3", "undated", "x", None),
            (8, "C3", "dated", "x", ts("2024-01-03")),
            (9, "c1", None, "x", ts("2024-01-01")),
        ],
        CUSTOMER,
    )
    headers = spark.createDataFrame(
        [
            (10, "A1", "C2", "2024-01-04", ts("2024-01-04")),
            (11, " A1", "C1 ", "2024-01-05", ts("2024-01-05")),
            (12, "A2", "C9", "n/a", ts("2024-01-05")),
            (13, None, "C1", "2024-01-06", ts("2024-01-06")),
            (14, "A3", None, "2024-01-07", ts("2024-01-07")),
        ],
        HEADER,
    )
    d = D
    lines = spark.createDataFrame(
        [
            (100, "A1", "I2", "900", "apple", d("2"), d("5"), d("0"), d("10"), "2023-12-31", ts("2024-01-08")),
            (101, "A1 ", " I2", "1000", " pear", d("1"), d("5"), d("1"), d("99"), "2024-01-05", ts("2024-01-08")),
            (102, "A2", "I10", None, "nut", d("3"), d("1"), d("0"), d("3"), "2024-01-05", ts("2024-01-08")),
            (103, "A2", None, None, "misc", None, d("1"), d("0"), None, "2024-01-05", ts("2024-01-08")),
            (104, "A9", "I3", "7", None, d("1"), d("2"), d("0"), d("2"), "2024-01-05", ts("2024-01-08")),
            (105, None, "I4", "8", "lost", d("1"), d("2"), d("0"), d("2"), "2024-01-05", ts("2024-01-08")),
        ],
        LINE,
    )
    return SalesStar(customers, headers, lines)


def test_staging_counts(star):
    assert star.stg_customer().count() == 8
    assert star.stg_invoice1().count() == 3
    assert star.stg_invoice2().count() == 5


def test_dim_customer(star):
    got = sorted(tuple(r) for r in star.dim_customer().collect())
    assert got == sorted(
        [
            (2, "C1", "ACME LTD", "2 Main St", ts("2024-01-02")),
            (4, "C2", "BOLT TWO", None, ts("2024-01-01")),
            (6, "", "BLANK", "x", ts("2024-01-01")),
            (7, "C3", "UNDATED", "x", None),
            (9, "c1", None, "x", ts("2024-01-01")),
        ]
    )


def test_dim_item_independent_maxima_and_dense_keys(star):
    got = sorted(tuple(r) for r in star.dim_item().collect())
    assert got == [(1, "I10", None, "NUT"), (2, "I2", "900", "PEAR"), (3, "I3", "7", None)]


def test_fact_sales(star):
    got = sorted(tuple(r) for r in star.fact_sales().collect())
    d = D
    assert got == [
        (100, 11, "A1", date(2024, 1, 5), 2, "C1", 2, "I2", d("2.00"), d("5.00"), d("0.00"), d("10.00"), ts("2024-01-08")),
        (101, 11, "A1", date(2024, 1, 5), 2, "C1", 2, "I2", d("1.00"), d("5.00"), d("1.00"), d("99.00"), ts("2024-01-08")),
        (102, 12, "A2", None, None, None, 1, "I10", d("3.00"), d("1.00"), d("0.00"), d("3.00"), ts("2024-01-08")),
        (103, 12, "A2", None, None, None, None, None, None, d("1.00"), d("0.00"), None, ts("2024-01-08")),
    ]


def test_report_has_29_checks_with_8_failing(star):
    rows = full_report(star.models()).collect()
    assert len(rows) == 29
    failing = {(r["model"], r["column_name"]) for r in rows if r["status"] == "fail"}
    assert failing == {
        ("stg_customer", "customer_name"),
        ("stg_invoice1", "customer_code"),
        ("stg_invoice2", "item_code"),
        ("stg_invoice2", "quantity"),
        ("stg_invoice2", "amount"),
        ("dim_customer", "customer_name"),
        ("dim_item", "item_name"),
        ("fact_sales", "amount"),
    }
    assert all(r["failures"] == 1 for r in rows if r["status"] == "fail")
    assert [r["model"] for r in rows][:4] == ["stg_customer"] * 4


def test_date_parse_shapes(spark):
    from ledgerflow.functions import parse_date_text

    texts = ["2024-03-05", "2024-03-05 14:22:10", "3/5/2024", "5-Mar-2024", "n/a", "", "2024-13-45", "2024",
             "2024-01-05 junk", " 2024-03-05", "00/00/0000", "31/31/2024", "2024-02-30", "12/31/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_date_text("t").alias("d")).collect())
    want = date(2024, 3, 5)
    assert got["2024-03-05"] == got["2024-03-05 14:22:10"] == got["3/5/2024"] == got["5-Mar-2024"] == want
    assert got["12/31/2024"] == date(2024, 12, 31)
    for bad in ["n/a", "", "2024-13-45", "2024", "2024-01-05 junk", " 2024-03-05", "00/00/0000", "31/31/2024", "2024-02-30"]:
        assert got[bad] is None, bad


# ---------------------------------------------------------------- key gate cases


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def test_gate_empty_batch_passes_even_without_key(spark):
    empty = spark.createDataFrame([], "other string")
    assert evaluate_gate(empty, "id", "t").messages == ["No new records found"]
    assert evaluate_gate(empty, "id", "t").valid


def test_gate_missing_key_fails(spark):
    rows = spark.createDataFrame([("a",)], "other string")
    result = evaluate_gate(rows, "id", "t")
    assert not result.valid and result.messages == ["Primary key column id not found"]


def test_gate_upper_case_key_column_is_found(spark):
    rows = spark.createDataFrame([(1,), (2,)], "ID bigint")
    assert evaluate_gate(rows, "id", "t").messages == ["Validation passed"]


def test_gate_counts_surplus_rows_and_nulls(spark):
    result = evaluate_gate(_ids(spark, [1, 1, 1, 2, None, None]), "id", "t")
    assert not result.valid
    assert result.messages == ["3 duplicate primary keys found in t", "2 null primary keys found in t"]
    frame = key_gate(_ids(spark, [1, 1, 1, 2, None, None]), "id", "t").collect()[0]
    assert (frame["duplicate_keys"], frame["null_keys"], frame["valid"]) == (3, 2, False)


def test_unique_check_counts_values_not_rows(spark):
    df = _ids(spark, [1, 1, 1, 2, None, None])
    assert unique_failures(df, "id").collect()[0]["failures"] == 1
    assert [tuple(r) for r in duplicate_values(df, "id").collect()] == [(1, 3)]


def test_gate_passes_unique_ids(spark):
    assert evaluate_gate(_ids(spark, [1, 2, 3]), "id", "t").messages == ["Validation passed"]


def test_relationship_failures_count_child_rows(spark):
    from ledgerflow.operators.quality import relationship_failures, relationship_violations

    child = _ids(spark, [1, 1, 1, 2, None, 3, 5, 5])
    parent = _ids(spark, [1, None])
    assert relationship_failures(child, "id", parent, "id").collect()[0]["failures"] == 4
    assert sorted(r["id"] for r in relationship_violations(child, "id", parent, "id").collect()) == [2, 3, 5, 5]
