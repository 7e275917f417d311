"""Publishing only gold rows that pass every declared check.

Rows are checked one by one before anything is published.  Those that fail go to
a quarantine table with their failed checks, so the published tables pass all
checks and no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup
from ledgerflow.operators.quality import Check, duplicate_values
from ledgerflow.plans.checks import GOLD_CHECKS
from ledgerflow.refresh import GOLD_MODELS, build_gold
from ledgerflow.warehouse import Warehouse


def with_failed_checks(rows: DataFrame, checks: list[Check], parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``failed_checks``, an array of (column_name, check_name).

    A unique check fails every row that shares its value; a relationship fails a
    known key that none of the ``parents`` rows has.
    """
    columns, failures = rows.columns, []
    for number, check in enumerate(checks):
        value, other = F.col(check.column), f"__other_{number}"
        if check.kind == "not_null":
            failed = value.isNull()
        elif check.kind == "unique":
            repeated = duplicate_values(rows.select(check.column), check.column).select(value.alias(other)).checkpoint()
            rows = lookup(rows, repeated, check.column, other, dim_rows=repeated.count())
            failed = F.col(other).isNotNull()
        else:
            known = parents[check.to_model].select(F.col(check.to_column).alias(other))
            rows = lookup(rows, known, check.column, other, dim_rows=known.count())
            failed = value.isNotNull() & F.col(other).isNull()
        failures.append(F.when(failed, F.struct(F.lit(check.column).alias("column_name"), F.lit(check.kind).alias("check_name"))))
    return rows.select(*columns, F.filter(F.array(*failures), lambda f: f.isNotNull()).alias("failed_checks"))


def publish_trusted_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace the gold tables with the rows that pass all checks; returns the quarantined rows per model.

    Dimensions come first: a fact row that refers to a quarantined dimension row is
    quarantined too.  Readers keep the old tables until all three are checked.
    """
    models, kept, quarantined = build_gold(warehouse), {}, {}
    for model in GOLD_MODELS:
        checked = with_failed_checks(models[model], [c for c in GOLD_CHECKS if c.model == model], kept).checkpoint()
        kept[model] = checked.where(F.size("failed_checks") == 0).drop("failed_checks")
        warehouse.replace("gold", f"{model}_quarantine", checked.where(F.size("failed_checks") > 0))
        quarantined[model] = warehouse.read("gold", f"{model}_quarantine")
    for model in GOLD_MODELS:
        warehouse.replace("gold", model, kept[model])
    return quarantined
