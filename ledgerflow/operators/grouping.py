"""Per-key attribute maxima.

Each attribute is the greatest non-NULL value of its own column within the key
group, by code point order; two attributes may come from different rows, and
``'900'`` is greater than ``'1000'``.  Partial aggregation runs before the
shuffle, so a hot key costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attributes_per_key(df: DataFrame, key: str | Column, attributes: dict[str, str | Column]) -> DataFrame:
    """``groupBy(key)`` with ``max`` of each attribute, named by the dict keys."""
    aggs = [F.max(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in attributes.items()]
    return df.groupBy(key).agg(*aggs)
