"""Silver, gold and the end-to-end daily refresh on one warehouse.

The daily run is: bronze load of every table, then silver views, then gold
tables, then the silver checks and the gold checks.  A failed bronze load
stops the run before anything downstream changes.  Gold is published before
the checks run; any failing check then fails the run with the report attached,
unless the run is report-only.  With ``check_before_publish`` the gold models
are checked first and published only if every check passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.bronze import BronzeLoader, LoadOutcome
from ledgerflow.control import CheckLog
from ledgerflow.operators.quality import ChecksFailed
from ledgerflow.plans import gold, silver
from ledgerflow.plans.checks import gold_report, silver_report
from ledgerflow.sales import LoadSpec
from ledgerflow.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER_MODELS = ("stg_customer", "stg_invoice1", "stg_invoice2")
GOLD_MODELS = ("dim_customer", "dim_item", "fact_sales")


def publish_silver(warehouse: Warehouse) -> None:
    """Create or replace the silver views over the bronze tables."""
    for model in SILVER_MODELS:
        bronze_table = warehouse.qualified("bronze", silver.SILVER_SOURCES[model])
        warehouse.publish_view("silver", model, silver.view_sql(model, bronze_table))


def silver_rows(warehouse: Warehouse, report: list | None = None) -> dict[str, int]:
    """Row counts of the silver views: those that their finished checks report, or else from one job."""
    if report is not None:
        counted = {r["model"]: r["model_rows"] for r in report if r["model_rows"] is not None}
        return {m: counted[m] for m in SILVER_MODELS}
    counts = reduce(
        DataFrame.unionByName,
        [warehouse.read("silver", m).agg(F.lit(m).alias("model"), F.count(F.lit(1)).alias("rows")) for m in SILVER_MODELS],
    ).collect()
    return {r["model"]: int(r["rows"]) for r in counts}


def build_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The gold models as DataFrames over the silver views (nothing written)."""
    stg_customer = warehouse.read("silver", "stg_customer")
    stg_invoice1 = warehouse.read("silver", "stg_invoice1")
    stg_invoice2 = warehouse.read("silver", "stg_invoice2")
    dim_customer = gold.dim_customer(stg_customer)
    dim_item, item_rows = gold.dim_item_counted(stg_invoice2)
    return {
        "dim_customer": dim_customer,
        "dim_item": dim_item,
        "fact_sales": gold.fact_sales(stg_invoice2, stg_invoice1, dim_customer, dim_item, None, item_rows),
    }


def publish_gold(warehouse: Warehouse) -> dict[str, int]:
    """Replace the gold tables in full: both dimensions first, then the fact from the written dimensions.

    Reading the dimensions back gives the fact exact row counts for them, so
    a dimension is broadcast to the fact only when its measured size allows.
    """
    stg_customer = warehouse.read("silver", "stg_customer")
    stg_invoice1 = warehouse.read("silver", "stg_invoice1")
    stg_invoice2 = warehouse.read("silver", "stg_invoice2")
    counts = {"dim_customer": warehouse.replace("gold", "dim_customer", gold.dim_customer(stg_customer))}
    items, _ = gold.dim_item_counted(stg_invoice2)
    counts["dim_item"] = warehouse.replace("gold", "dim_item", items)
    dim_customer = warehouse.read("gold", "dim_customer")
    dim_item = warehouse.read("gold", "dim_item")
    fact = gold.fact_sales(stg_invoice2, stg_invoice1, dim_customer, dim_item, counts["dim_customer"], counts["dim_item"])
    counts["fact_sales"] = warehouse.replace("gold", "fact_sales", fact)
    return counts


def layer_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    models = {m: warehouse.read("silver", m) for m in SILVER_MODELS}
    models.update({m: warehouse.read("gold", m) for m in GOLD_MODELS if warehouse.exists("gold", m)})
    return models


def log_report(rows: list) -> None:
    """Log every check of a finished layer; failing ones as warnings."""
    for r in rows:
        level = logging.WARNING if r["status"] == "fail" else logging.INFO
        log.log(level, "%s %s.%s: %s failures", r["check_name"], r["model"], r["column_name"], r["failures"])


def check_layers(
    models: dict[str, DataFrame], report_only: bool = False, report: Callable[[list], None] = log_report
) -> list:
    """Run the silver checks, report them, then do the same for the gold checks; returns all rows.

    The rows of not-null checks have their model's row count as ``model_rows``.

    Raises :class:`ledgerflow.operators.quality.ChecksFailed` after both reports
    if any check fails, unless ``report_only``.
    """
    rows = []
    for layer in (silver_report, gold_report):
        finished = layer(models, with_rows=True).collect()
        report(finished)
        rows += finished
    if not report_only and any(r["status"] == "fail" for r in rows):
        raise ChecksFailed(rows)
    return rows


@dataclass
class RefreshResult:
    loads: list[LoadOutcome]
    silver_rows: dict[str, int]
    gold_rows: dict[str, int]
    report: list
    run: int | None = None


def daily_refresh(
    warehouse: Warehouse,
    loader: BronzeLoader,
    specs: list[LoadSpec],
    sources: dict[str, DataFrame],
    report_only: bool = False,
    check_before_publish: bool = False,
    check_log: CheckLog | None = None,
) -> RefreshResult:
    """Bronze load, silver views, gold tables, then silver and gold checks.

    Raises :class:`ledgerflow.bronze.LoadFailed` if the bronze load fails and
    :class:`ledgerflow.operators.quality.ChecksFailed` on failing checks
    (after the report is complete) unless ``report_only``.  With a ``check_log``
    the report is kept there first, so a failed run leaves its results behind.
    """
    loads = loader.load_all(specs, sources)
    publish_silver(warehouse)
    if check_before_publish:
        check_layers({**layer_models(warehouse), **build_gold(warehouse)}, report_only)
    gold_rows = publish_gold(warehouse)
    report = check_layers(layer_models(warehouse), report_only=True)
    result = RefreshResult(loads, silver_rows(warehouse, report), gold_rows, report)
    if check_log:
        result.run = check_log.append(report, result.silver_rows | gold_rows)
    if not report_only and any(r["status"] == "fail" for r in report):
        raise ChecksFailed(report)
    return result
