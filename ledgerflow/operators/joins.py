"""Key lookups against a dimension.

A lookup joins rows to a dimension that has at most one row per key: a left
lookup keeps a miss with NULL dimension columns, and a NULL key matches
nothing.

* The dimension is broadcast only when its row count is known and its
  estimated size is under a limit.
* Otherwise the join shuffles, and a key holding a large share of the rows
  (a walk-in customer account, a best-selling item) would land in one task.
  Adaptive execution can split such a partition only when both join sides are
  fresh shuffles, which is not the case when the dimension comes out of a
  window or grouping on the same key.  So the lookup splits hot keys itself.
  One grouping with partial aggregation finds the keys with at least
  ``hot_rows`` rows on the left.  Their dimension rows, at most
  ``MAX_HOT_KEYS``, are broadcast; the same pass sends all other rows to the
  shuffled join.  Rows with a hot or NULL key pass through that join spread
  evenly, without a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast limit for a dimension, in estimated bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A key with at least this many rows on the looked-up side is joined by broadcast.
DEFAULT_HOT_ROWS = 1_000_000
# Hot keys of one lookup that are broadcast and named to the planner.
MAX_HOT_KEYS = 10_000

_TYPE_BYTES = {
    T.LongType: 8,
    T.IntegerType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.DoubleType: 8,
    T.FloatType: 4,
    T.BooleanType: 1,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def estimated_row_bytes(schema: T.StructType, string_bytes: int = 48) -> int:
    """A per-row size estimate from column types, with ``string_bytes`` per string."""
    total = 16
    for field in schema.fields:
        total += _TYPE_BYTES.get(type(field.dataType), string_bytes)
    return total


def fits_broadcast(df: DataFrame, rows: int | None, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``rows`` is known and ``rows`` times the row estimate is under the limit."""
    return rows is not None and rows * estimated_row_bytes(df.schema) <= limit_bytes


def hot_keys(df: DataFrame, key: str, min_rows: int) -> list:
    """Values of ``key``, NULL included, on at least ``min_rows`` rows.

    If there are more than :data:`MAX_HOT_KEYS`, the most frequent ones: any
    other key then has less than one in that many of all rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__key_rows")).where(F.col("__key_rows") >= min_rows)
    return [row[0] for row in counts.orderBy(F.desc("__key_rows")).limit(MAX_HOT_KEYS).collect()]


def lookup(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    how: str = "left",
    dim_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Join ``dim`` (one row per ``dim_key``) to ``left`` on ``left[left_key] == dim[dim_key]``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  The two key
    columns must have different names (rename the dimension's), so both stay
    available after the join.  ``hot_rows=None`` turns hot-key splitting off.
    """
    if left_key == dim_key:
        raise ValueError("rename the dimension key so that it differs from the looked-up column")
    match = F.col(left_key) == F.col(dim_key)
    if fits_broadcast(dim, dim_rows, broadcast_bytes):
        return left.join(F.broadcast(dim), match, how)
    if hot_rows is None or how not in ("left", "inner", "left_semi", "left_anti"):
        return left.join(dim, match, how)
    hot = hot_keys(left, left_key, hot_rows)
    if not hot:
        return left.join(dim, match, how)
    return _split_lookup(left, dim, left_key, dim_key, how, hot)


def _split_lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, how: str, hot: list) -> DataFrame:
    """:func:`lookup` in one pass over ``left``, with the rows of hot keys joined by broadcast."""
    key_type = left.schema[left_key].dataType
    schema = T.StructType([T.StructField("__hot_key", key_type)])
    keys = left.sparkSession.createDataFrame([(key,) for key in hot if key is not None], schema)
    dim = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("__dim_key"), F.struct(*dim.columns).alias("__dim_row"))
    hot_dim = dim.join(F.broadcast(keys), F.col("__dim_key") == F.col("__hot_key"), "left_semi")
    hot_dim = keys.join(hot_dim.withColumnRenamed("__dim_row", "__hot_row"), F.col("__hot_key") == F.col("__dim_key"), "left")
    rows = left.join(F.broadcast(hot_dim.drop("__dim_key")), F.col(left_key) == F.col("__hot_key"), "left")

    # Rows that need no shuffled match get a key that no dimension row has, and
    # a hash of the row in it deals them out evenly.
    done = F.col(left_key).isNull() | F.col("__hot_key").isNotNull()
    spread = F.when(done, F.xxhash64(*left.columns)).otherwise(F.lit(0))
    shuffled_key = F.struct(F.when(~done, F.col(left_key)).alias("key"), spread.alias("spread"))
    dim_side = F.struct(F.col("__dim_key").cast(key_type).alias("key"), F.lit(0).cast("bigint").alias("spread"))
    rows = rows.withColumn("__left_match", shuffled_key)
    rows = rows.join(dim.withColumn("__dim_match", dim_side), F.col("__left_match") == F.col("__dim_match"), "left")
    rows = rows.withColumn("__found", F.coalesce("__hot_row", "__dim_row"))
    if how in ("inner", "left_semi"):
        rows = rows.where(F.col("__found").isNotNull())
    elif how == "left_anti":
        rows = rows.where(F.col("__found").isNull())
    return rows.select(*left.columns, *([] if how in ("left_semi", "left_anti") else ["__found.*"]))
