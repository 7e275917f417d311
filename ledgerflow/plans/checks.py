"""The declared data-quality checks of the silver and gold layers (29 in all)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.operators.quality import Check, run_checks


def _declare(model: str, not_null: list[str], unique: list[str], relationships: list[tuple[str, str, str]] = ()) -> list[Check]:
    checks = [Check(model, c, "not_null") for c in not_null]
    checks += [Check(model, c, "unique") for c in unique]
    checks += [Check(model, c, "relationships", to_model, to_col) for c, to_model, to_col in relationships]
    return checks


SILVER_CHECKS: list[Check] = (
    _declare("stg_customer", ["customer_id", "customer_code", "customer_name"], ["customer_id"])
    + _declare("stg_invoice1", ["invoice_id", "invoice_no", "customer_code"], ["invoice_id"])
    + _declare("stg_invoice2", ["invoice_line_id", "invoice_no", "item_code", "quantity", "amount"], ["invoice_line_id"])
)

GOLD_CHECKS: list[Check] = (
    _declare("dim_customer", ["customer_id", "customer_code", "customer_name"], ["customer_id"])
    + _declare("dim_item", ["item_key", "item_code", "item_name"], ["item_key", "item_code"])
    + _declare(
        "fact_sales",
        ["invoice_line_id", "invoice_no", "amount"],
        ["invoice_line_id"],
        [("customer_id", "dim_customer", "customer_id"), ("item_key", "dim_item", "item_key")],
    )
)


def silver_report(models: dict[str, DataFrame], with_rows: bool = False) -> DataFrame:
    return run_checks(models, SILVER_CHECKS, with_rows)


def gold_report(models: dict[str, DataFrame], with_rows: bool = False) -> DataFrame:
    return run_checks(models, GOLD_CHECKS, with_rows)


def full_report(models: dict[str, DataFrame]) -> DataFrame:
    return run_checks(models, SILVER_CHECKS + GOLD_CHECKS)
