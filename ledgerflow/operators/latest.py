"""Latest row per key.

The newest cursor wins, a NULL cursor counting as newer than any value, then
the higher id.  ``row_number`` followed by a filter on 1 lets Catalyst insert a
partial group limit before the shuffle, so a hot key sends one row per map
task across the network rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def newest_first(cursor: str, tie_break: str) -> list[Column]:
    """Order for "latest": cursor descending with NULLs first, then tie-break descending."""
    return [F.col(cursor).desc_nulls_first(), F.col(tie_break).desc_nulls_first()]


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
