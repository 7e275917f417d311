"""Incremental bronze loads.

The daily load of one table:

1. read the saved cursor of the target;
2. scan the source for rows with a cursor strictly after it (pushed down to
   the scan; NULL cursors never qualify);
3. if the batch is not empty, write it to the stage table, so the source is
   read once and every later step sees the same rows;
4. gate the staged keys: a repeated or NULL key fails the whole batch;
5. upsert the stage into the bronze target by key (a new table version,
   switched in only after it is written);
6. advance the saved cursor to the batch maximum, never backwards;
7. append one audit row.

Data is written before the cursor, so a stop between 5 and 6 replays the same
batch on the next run, which the idempotent upsert absorbs.  Deletes at the
source are never propagated, and a row arriving late with a cursor at or before
the saved one is missed unless a look-back window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.control import AuditLog, CursorStore, utc_wall_clock
from ledgerflow.functions.cursor import INITIAL_CURSOR, cursor_literal, highest_cursor
from ledgerflow.operators.columns import fold_columns, ingestion_stamp, resolve_column, utc_now
from ledgerflow.operators.quality import NO_RECORDS, GateResult, evaluate_gate
from ledgerflow.operators.joins import fits_broadcast
from ledgerflow.operators.reconcile import differences, reconciled
from ledgerflow.operators.upsert import holds_keys, keyed_upsert
from ledgerflow.parts import PartedTable
from ledgerflow.sales import LoadSpec
from ledgerflow.sources.ranges import range_number, table_ranges
from ledgerflow.sources.scans import cursor_type, incremental_scan, window_scan
from ledgerflow.warehouse import Warehouse

LAYER = "bronze"


def cursor_text(value: datetime) -> str:
    """Saved-cursor text: ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when microseconds are not zero."""
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return f"{text}.{value.microsecond:06d}" if value.microsecond else text


def parse_cursor_text(text: str) -> datetime:
    return datetime.fromisoformat(text)


def stage_table_name(target: str) -> str:
    return f"STG_{target.upper()}_INCREMENTAL"


class ChangeReader(Protocol):
    """A source that is read between two cursor bounds, such as a database table."""

    def highest_cursor(self, after: str) -> datetime | None:
        """The greatest cursor after ``after`` now; None if nothing is newer."""

    def changes(self, after: str, upto: str) -> DataFrame:
        """The rows with ``after < cursor <= upto``."""


@dataclass
class LoadOutcome:
    """What one table's load did."""

    target: str
    source_name: str
    status: str
    rows_extracted: int
    rows_loaded: int
    messages: list[str] = field(default_factory=list)
    cursor_before: str | None = None
    cursor_after: str | None = None
    audit_id: int | None = None

    @property
    def audit_table_name(self) -> str:
        return self.target if self.status == "SUCCESS" else self.source_name


class LoadFailed(RuntimeError):
    """A load step failed; ``outcomes`` lists every table attempted so far."""

    def __init__(self, message: str, outcomes: list[LoadOutcome]):
        super().__init__(message)
        self.outcomes = outcomes


def stage_batch(warehouse: Warehouse, target: str, batch: DataFrame, layer: str = LAYER) -> tuple[DataFrame, int]:
    """Replace the target's stage table with the batch (upper-case column names).

    Returns the staged table and its row count, observed during the write.
    """
    name = stage_table_name(target)
    rows = warehouse.replace(layer, name, fold_columns(batch, "upper"))
    return warehouse.read(layer, name), rows


def apply_batch(
    warehouse: Warehouse, target: str, staged: DataFrame, key: str, rows: int, layer: str = LAYER, extend: bool = False
) -> int:
    """Upsert a staged batch into the target by key; returns rows staged (0 writes nothing).

    A target in a table format with ``MERGE`` is merged in place, and a target
    kept in parts gets new versions of the parts it touches.  Any other gets a
    complete new version that is switched in after it is written.

    A job of several batches sets ``extend`` once it has written such a version
    itself.  A batch whose keys are all new is then appended to that version, so the
    job's cost does not grow with the number of batches times the target's size.
    """
    if rows == 0:
        return 0
    parted = PartedTable.find(warehouse, layer, target)
    if parted:
        parted.upsert(staged, key, rows)
        return rows
    if warehouse.supports_merge(layer, target):
        current = warehouse.read(layer, target).columns
        aligned = staged.toDF(*[next((c for c in current if c.lower() == s.lower()), s) for s in staged.columns])
        warehouse.merge_by_key(layer, target, aligned, key)
        return rows
    held = warehouse.read(layer, target)
    if extend and not holds_keys(held, staged, key, batch_rows=rows):
        added = keyed_upsert(held.limit(0), staged, key, batch_rows=rows)
        warehouse.append(layer, target, added.hint("rebalance"))
        return rows
    warehouse.replace(layer, target, keyed_upsert(held, staged, key, batch_rows=rows))
    return rows


def _later(a: str | None, b: str | None) -> str | None:
    if a is None:
        return b
    if b is None:
        return a
    return a if parse_cursor_text(a) >= parse_cursor_text(b) else b


class BronzeLoader:
    """Runs load specs against a warehouse's bronze layer, its cursors and audit log."""

    def __init__(
        self,
        warehouse: Warehouse,
        cursors: CursorStore | None = None,
        audit: AuditLog | None = None,
        hook: Callable[[str, str], None] | None = None,
        fix_upper_bound: bool = True,
    ):
        self.warehouse = warehouse
        # Read the source's highest cursor first and bound the batch by it, so
        # a source read as several partition queries (JDBC) cannot let the
        # saved cursor pass a change one partition missed.
        self.fix_upper_bound = fix_upper_bound
        self.cursors = cursors or CursorStore(warehouse)
        self.audit = audit or AuditLog(warehouse)
        # hook(step, target) is called after "staged", "upserted" and "cursor_saved".
        # An exception that is not an Exception subclass (a stop) passes
        # through unaudited, as a killed process would.
        self.hook = hook or (lambda step, target: None)

    # ------------------------------------------------------------ one table
    def load(self, spec: LoadSpec, source: DataFrame | ChangeReader, lookback: timedelta | None = None) -> LoadOutcome:
        """The daily load of one table; raises :class:`LoadFailed` on a failed gate or step."""
        before = self.cursors.get(spec.target)
        after = before or INITIAL_CURSOR
        if lookback is not None:
            after = cursor_text(parse_cursor_text(after) - lookback)
        outcome = LoadOutcome(spec.target, spec.source_name, "SUCCESS", 0, 0, cursor_before=before, cursor_after=before)
        with self._audited(outcome):
            gate = self._stage_and_gate(spec, self._changes(source, spec, after))
            outcome.rows_extracted = gate.rows
            outcome.messages = gate.messages
            if not gate.valid:
                outcome.status = "FAILED"
            elif gate.rows > 0:
                staged = self.warehouse.read(LAYER, stage_table_name(spec.target))
                bootstrap_target(self.warehouse, spec.target, staged)
                outcome.rows_loaded = apply_batch(self.warehouse, spec.target, staged, spec.key, gate.rows)
                self.hook("upserted", spec.target)
                newest = _later(before, cursor_text(gate.max_cursor)) if gate.max_cursor is not None else before
                if newest is not None and newest != before:
                    self.cursors.save(spec.target, spec.cursor, newest)
                outcome.cursor_after = newest
                self.hook("cursor_saved", spec.target)
        return outcome

    @contextmanager
    def _audited(self, outcome: LoadOutcome, earlier: Sequence[LoadOutcome] = ()) -> Iterator[None]:
        """Append the attempt's audit row, whatever happens inside; raise :class:`LoadFailed` if it failed.

        The error lists the ``earlier`` outcomes of the same run too.
        """
        start = utc_wall_clock()
        try:
            yield
        except Exception as exc:
            outcome.status, outcome.rows_loaded, outcome.messages = "FAILED", 0, [str(exc)]
            outcome.audit_id = self._audit(outcome, start)
            raise LoadFailed(f"load of {outcome.source_name} failed: {exc}", [*earlier, outcome]) from exc
        outcome.audit_id = self._audit(outcome, start)
        if outcome.status == "FAILED":
            raise LoadFailed(f"validation failed for {outcome.source_name}: " + "; ".join(outcome.messages), [*earlier, outcome])

    def _changes(self, source: DataFrame | ChangeReader, spec: LoadSpec, after: str) -> DataFrame | None:
        """The change batch after ``after``, bounded above by the source's current maximum.

        Returns None when the batch is known to be empty: the bound already
        shows that nothing is newer than ``after``.
        """
        if not isinstance(source, DataFrame):
            top = source.highest_cursor(after)
            return None if top is None else source.changes(after, cursor_text(top))
        if not self.fix_upper_bound:
            return incremental_scan(source, spec.cursor, after)
        newer = incremental_scan(source, spec.cursor, after)
        top = newer.agg(highest_cursor(newer, spec.cursor)).collect()[0][0]
        if top is None:
            return None
        return window_scan(source, spec.cursor, after, cursor_text(top))

    def _stage_and_gate(self, spec: LoadSpec, batch: DataFrame | None) -> GateResult:
        # A batch bounded by the source maximum is known to hold that row.
        if batch is None or (not self.fix_upper_bound and batch.isEmpty()):
            return GateResult(True, [NO_RECORDS], 0, 0, 0, None)
        staged, _ = stage_batch(self.warehouse, spec.target, batch)
        self.hook("staged", spec.target)
        return evaluate_gate(staged, spec.key, spec.source_name, spec.cursor)

    def _audit(self, outcome: LoadOutcome, start: datetime) -> int:
        error = None if outcome.status == "SUCCESS" else "; ".join(outcome.messages)
        return self.audit.append(
            outcome.audit_table_name, start, utc_wall_clock(), outcome.rows_extracted, outcome.rows_loaded, outcome.status, error
        )

    # ------------------------------------------------------------ many tables
    def load_all(self, specs: list[LoadSpec], sources: dict[str, DataFrame | ChangeReader]) -> list[LoadOutcome]:
        """Load tables in order; the first failure stops the run (earlier tables stay loaded) and raises."""
        outcomes: list[LoadOutcome] = []
        for spec in specs:
            try:
                outcomes.append(self.load(spec, sources[spec.source_name]))
            except LoadFailed as failure:
                outcomes.extend(failure.outcomes)
                raise LoadFailed(str(failure), outcomes) from failure
        return outcomes

    # ------------------------------------------------------------ variants
    def load_with_quarantine(self, spec: LoadSpec, source: DataFrame, quarantine_table: str) -> tuple[LoadOutcome, DataFrame]:
        """Load the rows with a unique, non-NULL key; write the others to a quarantine table.

        Quarantined rows keep all source columns plus ``reason`` (``null_id`` or
        ``duplicate_id``).  The cursor advances to the whole batch's maximum.
        """
        before = self.cursors.get(spec.target)
        outcome = LoadOutcome(spec.target, spec.source_name, "SUCCESS", 0, 0, cursor_before=before, cursor_after=before)
        with self._audited(outcome):
            self._load_unique_keys(spec, source, quarantine_table, outcome)
        return outcome, self.warehouse.read(LAYER, quarantine_table)

    def _load_unique_keys(self, spec: LoadSpec, source: DataFrame, quarantine_table: str, outcome: LoadOutcome) -> None:
        before = outcome.cursor_before
        batch = self._changes(source, spec, before or INITIAL_CURSOR)
        if batch is None:
            batch = source.limit(0)
        # Work on the staged copy under the source's column names.
        staged = stage_batch(self.warehouse, spec.target, batch)[0].toDF(*batch.columns)
        key = resolve_column(staged, spec.key)
        keyed = staged.where(F.col(key).isNotNull())
        counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("__copies"))
        repeated = counts.where(F.col("__copies") > 1).select(key)
        found = repeated.count()
        repeated = F.broadcast(repeated) if fits_broadcast(repeated, found) else repeated
        bad = staged.where(F.col(key).isNull()).withColumn("reason", F.lit("null_id")).unionByName(
            keyed.join(repeated, key, "left_semi").withColumn("reason", F.lit("duplicate_id"))
        )
        # Rows of earlier batches stay; a replayed batch replaces its own.
        if self.warehouse.exists(LAYER, quarantine_table):
            held = self.warehouse.read(LAYER, quarantine_table)
            earlier = held.where(F.col(spec.cursor) <= cursor_literal(before or INITIAL_CURSOR))
            bad = earlier.unionByName(bad, allowMissingColumns=True)
        self.warehouse.replace(LAYER, quarantine_table, bad)
        good = keyed.join(repeated, key, "left_anti")
        stats = staged.agg(F.count(F.lit(1)).alias("rows"), highest_cursor(staged, spec.cursor).alias("max_cursor")).collect()[0]
        good_rows = good.count()
        bootstrap_target(self.warehouse, spec.target, self.warehouse.read(LAYER, stage_table_name(spec.target)))
        if good_rows:
            merged = keyed_upsert(self.warehouse.read(LAYER, spec.target), good, spec.key, batch_rows=good_rows)
            self.warehouse.replace(LAYER, spec.target, merged)
            outcome.rows_loaded = good_rows
        outcome.rows_extracted = int(stats["rows"])
        if stats["max_cursor"] is not None:
            newest = _later(before, cursor_text(stats["max_cursor"]))
            if newest != before:
                self.cursors.save(spec.target, spec.cursor, newest)
            outcome.cursor_after = newest

    def replay_missed(self, spec: LoadSpec, source: DataFrame) -> tuple[LoadOutcome, DataFrame]:
        """Load the rows that a strict cursor misses: not after the saved cursor, with a key the target lacks.

        They pass the key gate and the upsert of the daily load, but the saved
        cursor stays where it is.  Returns the outcome and the staged rows; a failed
        gate raises :class:`LoadFailed` with the rows still staged.
        """
        before = self.cursors.get(spec.target)
        outcome = LoadOutcome(spec.target, spec.source_name, "SUCCESS", 0, 0, cursor_before=before, cursor_after=before)
        with self._audited(outcome):
            bound = cursor_literal(before or INITIAL_CURSOR, cursor_type(source, spec.cursor))
            late = source.where((F.col(spec.cursor) <= bound) & F.col(spec.key).isNotNull())
            bootstrap_target(self.warehouse, spec.target, fold_columns(source, "upper"))
            held = self.warehouse.read(LAYER, spec.target).select(F.col(spec.key).alias("__held_key"))
            late = late.join(held, F.col(spec.key) == F.col("__held_key"), "left_anti")
            staged, _ = stage_batch(self.warehouse, spec.target, late)
            gate = evaluate_gate(staged, spec.key, spec.source_name, spec.cursor)
            outcome.rows_extracted, outcome.messages = gate.rows, gate.messages
            if gate.valid:
                outcome.rows_loaded = apply_batch(self.warehouse, spec.target, staged, spec.key, gate.rows)
            else:
                outcome.status = "FAILED"
            if self.cursors.get(spec.target) != before:
                raise RuntimeError(f"the saved cursor of {spec.target} moved during a replay")
        return outcome, staged

    def reconcile(self, spec: LoadSpec, source: DataFrame) -> DataFrame:
        """Make the target equal to its source, deletes included; cursors play no part.

        Returns the written list of keys and actions (see
        :func:`ledgerflow.operators.reconcile.differences`).  Keys whose source rows
        disagree are reported and left as they are.
        """
        bootstrap_target(self.warehouse, spec.target, fold_columns(source, "upper"))
        target = self.warehouse.read(LAYER, spec.target)
        key = resolve_column(target, spec.key)
        log_name = f"{spec.target}_RECONCILED"
        self.warehouse.replace(LAYER, log_name, differences(target, source, key))
        actions = self.warehouse.read(LAYER, log_name)
        if not actions.where("action <> 'conflict'").isEmpty():
            self.warehouse.replace(LAYER, spec.target, reconciled(target, source, key, actions))
        return actions

    def backfill(self, spec: LoadSpec, source: DataFrame, step: timedelta = timedelta(days=7)) -> list[LoadOutcome]:
        """Catch up in cursor slices of ``step``, saving the cursor after each slice.

        Without a saved cursor the first slice starts at the earliest non-NULL
        cursor, inclusive.  With one (after a stop) it resumes after it.  A slice
        that fails the gate stops the job, keeping earlier slices.

        The first slice with rows gives the target a new version.  Later slices are
        appended to it, except those that change rows it already holds: they give the
        target a new version again.
        """
        saved = self.cursors.get(spec.target)
        outcomes: list[LoadOutcome] = []
        try:
            lowest = F.min(spec.cursor).cast("timestamp_ntz").alias("lo")
            bounds = source.agg(lowest, F.max(spec.cursor).cast("timestamp_ntz").alias("hi")).collect()[0]
        except Exception as exc:  # a source that cannot be read is a failed attempt too
            with self._audited(LoadOutcome(spec.target, spec.source_name, "FAILED", 0, 0, [], saved, saved)):
                raise exc
        if bounds["hi"] is None:
            return outcomes
        first, extend = saved is None, False
        position = bounds["lo"] if first else parse_cursor_text(saved)
        while first or position < bounds["hi"]:
            end = position + step
            outcome = LoadOutcome(spec.target, spec.source_name, "SUCCESS", 0, 0, cursor_before=saved, cursor_after=saved)
            with self._audited(outcome, outcomes):
                batch = window_scan(source, spec.cursor, cursor_text(position), cursor_text(end), include_lower=first)
                gate = self._stage_and_gate(spec, None if batch.isEmpty() else batch)
                outcome.rows_extracted, outcome.messages = gate.rows, gate.messages
                if gate.valid:
                    if gate.rows:
                        staged = self.warehouse.read(LAYER, stage_table_name(spec.target))
                        bootstrap_target(self.warehouse, spec.target, staged)
                        outcome.rows_loaded = apply_batch(self.warehouse, spec.target, staged, spec.key, gate.rows, extend=extend)
                        extend = True
                    saved = cursor_text(end)
                    self.cursors.save(spec.target, spec.cursor, saved)
                    outcome.cursor_after = saved
                else:
                    outcome.status = "FAILED"
            outcomes.append(outcome)
            position, first = end, False
        return outcomes


# ---------------------------------------------------------------- standalone load


@dataclass
class SnapshotOutcome:
    target: str
    rows_loaded: int
    last_value: str | None
    load_type: str


def _changes_until_now(source: DataFrame, cursor_column: str, saved: str | None) -> DataFrame:
    """All rows, or those after ``saved``, up to the source's highest cursor at this moment.

    The bound keeps the saved cursor from passing a change that one partition of
    the read missed.  A first load keeps the rows without a cursor.
    """
    rows = incremental_scan(source, cursor_column, saved)
    top = rows.agg(highest_cursor(rows, cursor_column)).collect()[0][0]
    if top is None:
        return rows
    known = F.col(cursor_column) <= cursor_literal(cursor_text(top), cursor_type(source, cursor_column))
    return rows.where(known | F.col(cursor_column).isNull() if saved is None else known)


def load_snapshot_then_increment(
    warehouse: Warehouse,
    specs: list[LoadSpec],
    sources: dict[str, DataFrame],
    cursor_column: str = "updated_at",
    cursors: CursorStore | None = None,
    instant: datetime | None = None,
) -> list[SnapshotOutcome]:
    """The standalone load: a snapshot on the first run, then increments on ``cursor_column``.

    Creates the layer schemas and any missing target from the stamped batch
    (upper-case names plus ``_INGESTED_AT``), stamps one UTC instant per
    batch, upserts by key without a gate, saves the cursor per target and
    skips empty batches.
    """
    warehouse.create_layers()
    cursors = cursors or CursorStore(warehouse)
    results = []
    for spec in specs:
        source = sources[spec.source_name]
        saved = cursors.get(spec.target)
        batch = _changes_until_now(source, cursor_column, saved)
        if batch.isEmpty():
            results.append(SnapshotOutcome(spec.target, 0, saved, cursor_column))
            continue
        stamped = fold_columns(ingestion_stamp(batch, instant or utc_now(), "_ingested_at"), "upper")
        bootstrap_target(warehouse, spec.target, stamped)
        staged, rows = stage_batch(warehouse, spec.target, stamped)
        stats = staged.agg(highest_cursor(staged, cursor_column).alias("max_cursor")).collect()[0]
        apply_batch(warehouse, spec.target, staged, spec.key, rows)
        value = saved
        if stats["max_cursor"] is not None:
            value = _later(saved, cursor_text(stats["max_cursor"]))
            cursors.save(spec.target, cursor_column, value)
        results.append(SnapshotOutcome(spec.target, rows, value, cursor_column))
    return results


def copy_in_ranges(warehouse: Warehouse, source: DataFrame, name: str, key: str, layer: str = LAYER, readers: int = 16) -> DataFrame:
    """Copy a whole source table in balanced key ranges, each written by a reader of its own.

    Writes the copy as ``name`` and the ranges with their bounds and rows as
    ``name_RANGES``.  Returns one row about the copy: its rows and distinct keys, the
    ranges that hold keys, and the rows of the largest range with several keys.
    """
    ranges = table_ranges(source, key, readers)
    listed = [(number, r.lower, r.upper, r.rows) for number, r in enumerate(ranges, 1)]
    schema = "number int, lower bigint, upper bigint, rows bigint"
    warehouse.replace(layer, f"{name}_RANGES", warehouse.spark.createDataFrame(listed, schema))
    number = range_number(key, ranges).alias("__range")
    warehouse.replace(layer, name, source.select("*", number).hint("rebalance", "__range").drop("__range"))
    copy = warehouse.read(layer, name).select(number, F.col(key).alias("__key"))
    held = copy.groupBy("__range").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("__key").alias("ids"))
    several = F.max(F.when(F.col("ids") > 1, F.col("rows")))
    return held.agg(
        F.lit(name).alias("table_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("ids"), F.lit(0)).alias("ids"),
        F.count_if(F.col("__range") > 0).alias("ranges"), F.coalesce(several, F.lit(0)).alias("largest_range"),
    )


def bootstrap_target(warehouse: Warehouse, target: str, stamped_batch: DataFrame, layer: str = LAYER) -> bool:
    """Create the layer schemas and an empty target shaped like the batch if none exists."""
    warehouse.create_layers()
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in stamped_batch.schema.fields])
    return warehouse.create_empty(layer, target, schema)
