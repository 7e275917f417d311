"""Keyed upsert of a change batch into a target, as a DataFrame.

A matched target row takes every batch column, NULLs included, with no recency
test; other batch rows are inserted; nothing is deleted.  The result is
``target rows whose key is not in the batch`` plus ``the batch``:

* the anti-join reads only the batch's keys; they are broadcast when the batch
  row count is known and small, so the large target is scanned once with no
  shuffle;
* columns that exist only in the target keep their values on update (carried
  over by a join on the key) and are NULL on insert;
* columns that exist only in the batch are rejected, since the target's shape
  never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast


def align_to_target(batch: DataFrame, target_columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Rename batch columns to the target's spelling (names match without regard to case).

    Returns the renamed batch and the target columns the batch lacks.
    """
    by_lower = {c.lower(): c for c in target_columns}
    extra = [c for c in batch.columns if c.lower() not in by_lower]
    if extra:
        raise ValueError(f"batch columns {extra} do not exist in the target {target_columns}")
    renamed = batch.toDF(*[by_lower[c.lower()] for c in batch.columns])
    present = {c.lower() for c in batch.columns}
    missing = [c for c in target_columns if c.lower() not in present]
    return renamed, missing


def _keys_of(batch: DataFrame, key: str, batch_rows: int | None, broadcast_bytes: int) -> DataFrame:
    """The batch's non-NULL keys as ``__batch_key``, marked for broadcast when known to be few."""
    keys = batch.select(F.col(key).alias("__batch_key")).where(F.col("__batch_key").isNotNull())
    small = batch_rows is not None and fits_broadcast(keys, batch_rows, broadcast_bytes)
    return F.broadcast(keys) if small else keys


def holds_keys(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    batch_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """True if upserting ``batch`` would change rows of the target; reads only the target's keys."""
    batch, _ = align_to_target(batch, target.columns)
    tkey = next(c for c in target.columns if c.lower() == key.lower())
    keys = _keys_of(batch, tkey, batch_rows, broadcast_bytes)
    return target.select(tkey).join(keys, F.col(tkey) == F.col("__batch_key"), "left_semi").count() > 0


def keyed_upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    batch_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The target after upserting ``batch`` by ``key``, in the target's column order."""
    columns = target.columns
    batch, missing = align_to_target(batch, columns)
    tkey = next(c for c in columns if c.lower() == key.lower())
    keys = _keys_of(batch, tkey, batch_rows, broadcast_bytes)
    kept = target.join(keys, F.col(tkey) == F.col("__batch_key"), "left_anti")
    if missing:
        # Target-only columns keep their values for matched keys.
        carry = target.select(F.col(tkey).alias("__carry_key"), *[F.col(c).alias(f"__carry_{c}") for c in missing])
        batch = batch.join(carry, F.col(tkey) == F.col("__carry_key"), "left")
        batch = batch.select(*[F.col(f"__carry_{c}").alias(c) if c in missing else F.col(c) for c in columns])
    else:
        batch = batch.select(*columns)
    return kept.unionByName(batch)


def change_counts(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    batch_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """What upserting ``batch`` would do: batch_rows, batch_ids, inserted, updated, unchanged.

    A batch id is *inserted* if the target lacks it, *unchanged* if every batch
    row with that id equals the target row in all batch columns (NULL equal to
    NULL), and *updated* otherwise.  When the batch's row count is known and
    small, the target is first cut down to the batch's keys with a broadcast
    semi-join, so the large target is scanned once and never shuffled.
    """
    batch, _ = align_to_target(batch, target.columns)
    tkey = next(c for c in target.columns if c.lower() == key.lower())
    cols = batch.columns
    b = batch.select(F.struct(*cols).alias("__row"), F.col(tkey).alias("__id"))
    t = target.select(F.struct(*cols).alias("__trow"), F.col(tkey).alias("__tid"))
    keys = batch.select(F.col(tkey).alias("__tid")).where(F.col("__tid").isNotNull())
    if batch_rows is not None and fits_broadcast(keys, batch_rows, broadcast_bytes):
        t = t.join(F.broadcast(keys.distinct()), "__tid", "left_semi")
    per_row = b.join(t, F.col("__id") == F.col("__tid"), "left").select(
        "__id",
        F.col("__tid").isNotNull().alias("__in_target"),
        F.col("__row").eqNullSafe(F.col("__trow")).alias("__same"),
    )
    per_id = per_row.groupBy("__id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("__in_target").alias("in_target"),
        F.min(F.col("__same").cast("int")).alias("all_same"),
    )
    known = F.col("__id").isNotNull()
    return per_id.agg(
        F.sum("rows").cast("long").alias("batch_rows"),
        F.count_if(known).cast("long").alias("batch_ids"),
        F.count_if(known & ~F.col("in_target")).cast("long").alias("inserted"),
        F.count_if(known & F.col("in_target") & (F.col("all_same") == 0)).cast("long").alias("updated"),
        F.count_if(known & F.col("in_target") & (F.col("all_same") == 1)).cast("long").alias("unchanged"),
    ).select(
        F.coalesce("batch_rows", F.lit(0).cast("long")).alias("batch_rows"),
        "batch_ids",
        "inserted",
        "updated",
        "unchanged",
    )
