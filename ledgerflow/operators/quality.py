"""Data-quality operators.

Two meanings of "duplicate" are kept apart on purpose:

* the batch key gate counts rows beyond the first per key value, with NULL keys
  forming one group (keys 1, 1, 1, 2, NULL, NULL give 3);
* the uniqueness check counts non-NULL values that occur more than once
  (the same keys give 1).

Every check is an aggregate that runs on the executors; only counts reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cursor import highest_cursor
from ledgerflow.operators.columns import resolve_column
from ledgerflow.operators.joins import lookup

NO_RECORDS = "No new records found"
PASSED = "Validation passed"


# ---------------------------------------------------------------- key gate


def batch_profile(batch: DataFrame, key: str | None, cursor: str | None = None) -> DataFrame:
    """One row: rows, null_keys, duplicate_keys and, if a cursor is named, max_cursor."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    if key is not None:
        k = F.col(key)
        aggs += [F.count_if(k.isNull()).alias("null_keys"), F.count_distinct(k).alias("distinct_keys")]
    else:
        aggs += [F.lit(0).cast("long").alias("null_keys"), F.lit(0).cast("long").alias("distinct_keys")]
    if cursor is not None:
        aggs.append(highest_cursor(batch, cursor).alias("max_cursor"))
    prof = batch.agg(*aggs)
    null_group = F.when(F.col("null_keys") > 0, F.lit(1)).otherwise(F.lit(0))
    dup = (F.col("rows") - F.col("distinct_keys") - null_group).cast("long")
    cols = [F.col("rows"), F.col("null_keys").cast("long").alias("null_keys"), dup.alias("duplicate_keys")]
    if cursor is not None:
        cols.append(F.col("max_cursor"))
    return prof.select(*cols)


def gate_messages(rows: Column, duplicate_keys: Column, null_keys: Column, source: str, key_found: bool = True, key: str = "id") -> Column:
    """Gate messages as an array column, in the order the gate reports them."""
    if not key_found:
        problems = F.array(F.lit(f"Primary key column {key} not found"))
    else:
        dup_msg = F.when(duplicate_keys > 0, F.concat(duplicate_keys.cast("string"), F.lit(f" duplicate primary keys found in {source}")))
        null_msg = F.when(null_keys > 0, F.concat(null_keys.cast("string"), F.lit(f" null primary keys found in {source}")))
        problems = F.filter(F.array(dup_msg, null_msg), lambda m: m.isNotNull())
    return (
        F.when(rows == 0, F.array(F.lit(NO_RECORDS)))
        .when(F.size(problems) == 0, F.array(F.lit(PASSED)))
        .otherwise(problems)
    )


def key_gate(batch: DataFrame, key: str, source: str) -> DataFrame:
    """One row: table_name, rows, duplicate_keys, null_keys, valid, messages.

    An empty batch passes; a missing key column fails a non-empty batch;
    otherwise any repeated or NULL key fails the whole batch.
    """
    found = resolve_column(batch, key)
    prof = batch_profile(batch, found)
    messages = gate_messages(F.col("rows"), F.col("duplicate_keys"), F.col("null_keys"), source, found is not None, key)
    valid = (F.col("rows") == 0) | ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0) & F.lit(found is not None))
    return prof.select(
        F.lit(source).alias("table_name"),
        F.col("rows"),
        F.col("duplicate_keys"),
        F.col("null_keys"),
        valid.alias("valid"),
        messages.alias("messages"),
    )


@dataclass(frozen=True)
class GateResult:
    """Outcome of the key gate for one batch, with the batch's highest cursor."""

    valid: bool
    messages: list[str]
    rows: int
    duplicate_keys: int
    null_keys: int
    max_cursor: object = None


def evaluate_gate(batch: DataFrame, key: str, source: str, cursor: str | None = None) -> GateResult:
    """Run the gate and the batch summary in one aggregate job."""
    found = resolve_column(batch, key)
    cur = resolve_column(batch, cursor) if cursor else None
    row = batch_profile(batch, found, cur).collect()[0]
    rows, dup, nulls = int(row["rows"]), int(row["duplicate_keys"]), int(row["null_keys"])
    max_cursor = row["max_cursor"] if cur else None
    if rows == 0:
        return GateResult(True, [NO_RECORDS], 0, 0, 0, None)
    if found is None:
        return GateResult(False, [f"Primary key column {key} not found"], rows, 0, 0, max_cursor)
    issues = []
    if dup > 0:
        issues.append(f"{dup} duplicate primary keys found in {source}")
    if nulls > 0:
        issues.append(f"{nulls} null primary keys found in {source}")
    return GateResult(not issues, issues or [PASSED], rows, dup, nulls, max_cursor)


# ---------------------------------------------------------------- model checks


def not_null_counts(df: DataFrame, columns: list[str], with_rows: bool = False) -> DataFrame:
    """(column_name, failures): NULL rows per column, all columns in one scan.

    ``with_rows`` puts the number of all rows before them, as ``model_rows``.
    """
    rows = [F.count(F.lit(1)).alias("model_rows")] if with_rows else []
    wide = df.agg(*rows, *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return wide.unpivot(["model_rows"] if with_rows else [], columns, "column_name", "failures")


def duplicate_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Each non-NULL value of ``column`` occurring on two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failures``: the number of non-NULL values that repeat."""
    return duplicate_values(df, column).agg(F.count(F.lit(1)).cast("long").alias("failures"))


def relationship_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    The anti-join splits hot child keys (see :func:`ledgerflow.operators.joins.lookup`).
    """
    parent_keys = parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return lookup(child.where(F.col(fk).isNotNull()), parent_keys, fk, "__parent_key", "left_anti")


def relationship_failures(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, ``failures``: child rows with a non-NULL key absent from the parent.

    Child keys are counted before the anti-join, so partial aggregation
    collapses a hot key to one row per map task and the join sees each key
    once.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("__child_key")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    parent_keys = parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    missing = per_key.join(parent_keys, F.col("__child_key") == F.col("__parent_key"), "left_anti")
    return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("failures"))


@dataclass(frozen=True)
class Check:
    """A declared check on one model column."""

    model: str
    column: str
    kind: str  # not_null, unique or relationships
    to_model: str | None = None
    to_column: str | None = None


def run_checks(models: dict[str, DataFrame], checks: list[Check], with_rows: bool = False) -> DataFrame:
    """Evaluate declared checks into (model, column_name, check_name, failures, status).

    Not-null checks of one model share a single scan; each uniqueness and
    referential check is one aggregate.  Rows keep the declaration order.
    ``with_rows`` adds ``model_rows``, the model's row count, to its not-null checks:
    their scan sees every row, so no other is needed to count them.
    """
    no_rows = [F.lit(None).cast("long").alias("model_rows")] if with_rows else []
    parts: list[DataFrame] = []
    order = {(c.model, c.column, c.kind): i for i, c in enumerate(checks)}
    by_model: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_model.setdefault(c.model, []).append(c.column)
    for model, columns in by_model.items():
        parts.append(
            not_null_counts(models[model], columns, with_rows).select(
                F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("check_name"), "failures", *["model_rows"] * with_rows
            )
        )
    for c in checks:
        if c.kind == "unique":
            res = unique_failures(models[c.model], c.column)
        elif c.kind == "relationships":
            res = relationship_failures(models[c.model], c.column, models[c.to_model], c.to_column)
        elif c.kind == "not_null":
            continue
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        parts.append(
            res.select(
                F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"), "failures", *no_rows
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    ordinal = F.create_map(*[x for (m, col, k), i in order.items() for x in (F.lit(f"{m}|{col}|{k}"), F.lit(i))])
    key = F.concat_ws("|", "model", "column_name", "check_name")
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return (
        report.withColumn("status", status)
        .withColumn("__ord", ordinal[key])
        .orderBy("__ord")
        .drop("__ord")
    )


class ChecksFailed(RuntimeError):
    """Raised after reporting when any declared check has failures."""

    def __init__(self, report_rows: list):
        self.report_rows = report_rows
        failing = [f"{r['model']}.{r['column_name']} {r['check_name']}: {r['failures']}" for r in report_rows if r["status"] == "fail"]
        super().__init__("data-quality checks failed: " + "; ".join(failing))
