"""Make a keyed table equal to its source again.

Unlike an upsert of changes, the comparison covers every row of both sides, so
it also finds rows that a cursor missed and rows deleted at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.upsert import align_to_target


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together name a row's values.

    Each value goes with whether it is NULL, since hashing skips NULLs.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *reversed(parts))]


def differences(target: DataFrame, source: DataFrame, key: str, with_source: bool = False) -> DataFrame:
    """What each key needs for the target to equal the source: ``key`` and ``action``.

    ``insert``, ``update`` and ``delete`` speak for themselves; ``conflict`` marks
    a key whose source rows differ from each other.  Keys that agree give no row.
    Rows are compared in all columns, NULL equal to NULL; repeated source rows
    count once and those with a NULL key not at all.  Only keys and digests are
    shuffled.

    ``with_source`` adds the source's other columns: a key then has one row per
    source row, or one with NULLs if the source lacks it.  Both sides are still read
    once, and only the columns that are used later are shuffled along.
    """
    source, missing = align_to_target(source, target.columns)
    if missing:
        raise ValueError(f"source columns {missing} are missing")
    others = [f for f in source.schema if f.name != key] if with_source else []
    digest = [c.alias(name) for c, name in zip(row_digest(target.columns), ("__a", "__b"))]
    both = source.select(F.col(key), F.lit(False).alias("__in_target"), *digest, *[f.name for f in others])
    both = both.unionAll(target.select(F.col(key), F.lit(True), *digest, *[F.lit(None).cast(f.dataType).alias(f.name) for f in others]))
    both = both.where(F.col(key).isNotNull())
    row, in_target = F.struct("__a", "__b"), F.col("__in_target")
    if with_source:
        # In this order a key's source rows come first, and its last row is the target's, if it has one.
        in_order = Window.partitionBy(key).orderBy("__in_target", "__a", "__b")
        all_of_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ends = [f(c).over(all_of_key).alias(f"{c}_{name}") for name, f in (("first", F.first), ("last", F.last)) for c in ("__in_target", "__a", "__b")]
        compared = both.select("*", F.row_number().over(in_order).alias("__position"), *ends)
        first = F.when(~F.col("__in_target_first"), F.struct("__a_first", "__b_first"))
        held = F.when(F.col("__in_target_last"), F.struct("__a_last", "__b_last"))
        compared = compared.withColumn("__differs", ~in_target & ((F.col("__a") != F.col("__a_first")) | (F.col("__b") != F.col("__b_first"))))
        compared = compared.withColumn("__conflict", F.max("__differs").over(all_of_key)).where(~in_target | (F.col("__position") == 1))
        conflict = F.col("__conflict")
    else:
        of_source = F.when(~in_target, row)
        compared = both.groupBy(key).agg(
            F.min(of_source).alias("__first"), F.max(of_source).alias("__last"), F.max(F.when(in_target, row)).alias("__held")
        )
        first, held = F.col("__first"), F.col("__held")
        conflict = first != F.col("__last")
    action = (
        F.when(first.isNull(), "delete").when(conflict, "conflict").when(held.isNull(), "insert").when(held != first, "update")
    )
    return compared.where(action.isNotNull()).select(key, action.alias("action"), *[f.name for f in others])


def reconciled(target: DataFrame, source: DataFrame, key: str, actions: DataFrame) -> DataFrame:
    """The target after ``actions`` from :func:`differences`; keys in conflict stay as they are."""
    source, _ = align_to_target(source, target.columns)
    stale = actions.where("action IN ('update', 'delete')").select(key)
    fresh = actions.where("action IN ('insert', 'update')").select(key)
    taken = source.join(fresh, key, "left_semi").dropDuplicates([key])
    return target.join(stale, key, "left_anti").select(*target.columns).unionByName(taken.select(*target.columns))
