"""Projections over whole tables: renaming, folding names, key filters, stamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select ``mapping`` as ``new_name -> source column``; other columns are dropped."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def fold_columns(df: DataFrame, case: str = "upper") -> DataFrame:
    """Rename every column to the upper (or lower) case of its name; values are untouched."""
    if case not in ("upper", "lower"):
        raise ValueError("case must be 'upper' or 'lower'")
    return df.toDF(*[c.upper() if case == "upper" else c.lower() for c in df.columns])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL; blank keys are kept."""
    return df.where(F.col(key).isNotNull())


def utc_now() -> datetime:
    """The current instant, time-zone aware in UTC."""
    return datetime.now(timezone.utc)


def ingestion_stamp(df: DataFrame, instant: datetime | None = None, name: str = "_ingested_at") -> DataFrame:
    """Add one UTC instant, the same on every row of the batch."""
    moment = instant or utc_now()
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return df.withColumn(name, F.lit(moment).cast("timestamp"))


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` without regard to case."""
    for column in df.columns:
        if column.lower() == name.lower():
            return column
    return None
