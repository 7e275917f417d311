"""Consecutive numbering in a global order without a single-partition window.

``row_number() OVER (ORDER BY k)`` with no partitioning moves every row into one
task.  Instead the rows are range-partitioned and sorted within partitions,
pinned with a reliable checkpoint (range bounds are sampled, so a recomputed
partitioning could differ), counted per partition, and numbered as
``offset(partition) + position within partition``.  The result equals the
global window.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import DEFAULT_HOT_ROWS, lookup

_PID = "__partition_id"
_MID = "__row_tag"


def number_rows(df: DataFrame, order_by: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Append ``name`` = 1..n following ``order_by``; ties are numbered in any order.

    When the order keys are distinct (for example after a grouping), the
    numbers are a dense, gap-free surrogate key.
    """
    return number_rows_counted(df, order_by, name, num_partitions)[0]


# Rows per range partition when the caller does not fix the partition count.
ROWS_PER_PARTITION = 2_000_000


def number_rows_counted(
    df: DataFrame, order_by: list[Column], name: str, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """:func:`number_rows`, also returning the number of rows (known from the offsets).

    Without ``num_partitions`` the range partitions hold about
    :data:`ROWS_PER_PARTITION` rows each, at most ``spark.sql.shuffle.partitions``
    of them, so a small input is not spread over thousands of tiny partitions.
    """
    spark = df.sparkSession
    # The input is read by the range sampling job and by the checkpoint job;
    # keeping it between the two avoids computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if num_partitions:
            parts = num_partitions
        else:
            ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
            parts = max(1, min(ceiling, -(-source.count() // ROWS_PER_PARTITION)))
        ranged = source.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
        pinned = ranged.checkpoint(eager=True)
    finally:
        source.unpersist()
    # The checkpointed partitions are fixed files, so partition ids and the
    # per-partition row tags are the same in the count job and in later reads.
    tagged = pinned.select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
    counts = {row[_PID]: row["count"] for row in tagged.groupBy(_PID).count().collect()}
    if not counts:
        return pinned.withColumn(name, F.lit(None).cast("long")), 0
    offsets, running = [], 0
    for pid in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    # monotonically_increasing_id = (partition id << 33) + position in partition
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = tagged.withColumn(name, (offset + position + F.lit(1)).cast("long")).drop(_PID, _MID)
    return numbered, running


def rank_by(df: DataFrame, value: str, name: str = "rank", descending: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Competition rank: 1 + the number of rows with a strictly better ``value``; ties share a rank.

    Rows are numbered in value order by :func:`number_rows`, with a hash of the
    whole row as tie-breaker so that a value shared by many rows spreads over
    several range partitions.  Each value's rank is its smallest position,
    found by a grouping (partial aggregation collapses a hot value) and joined
    back by a lookup that splits hot values.  NULL values rank last.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    tie_break = F.xxhash64(*[F.col(c) for c in df.columns])
    positions, total = number_rows_counted(df, [order, tie_break], "__position", num_partitions)
    firsts = positions.groupBy(F.col(value).alias("__value")).agg(F.min("__position").alias(name))
    # No value can be hot when the whole input is smaller than the threshold.
    hot_rows = DEFAULT_HOT_ROWS if total >= DEFAULT_HOT_ROWS else None
    valued = lookup(
        positions.where(F.col(value).isNotNull()),
        firsts.where(F.col("__value").isNotNull()),
        value,
        "__value",
        "inner",
        hot_rows=hot_rows,
    ).drop("__value")
    null_rank = firsts.where(F.col("__value").isNull()).select(name).collect()
    unvalued = positions.where(F.col(value).isNull()).withColumn(
        name, F.lit(null_rank[0][0] if null_rank else None).cast("long")
    )
    return valued.unionByName(unvalued).drop("__position")


def running_totals(df: DataFrame, position: str, sums: dict[str, Column], stretch_rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """Append the sum of each column over all rows up to and including this one, by ``position`` (1..n).

    Positions are cut into stretches that are summed on their own; the total
    before each stretch comes from one row per stretch.
    """
    rows = df.select("*", F.floor((F.col(position) - 1) / stretch_rows).alias("__stretch"), *[c.alias(f"__{name}") for name, c in sums.items()])
    so_far = Window.partitionBy("__stretch").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(F.lit(0)).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("__stretch").agg(*[F.sum(f"__{name}").alias(f"__{name}") for name in sums])
    stretches = stretches.select("__stretch", *[F.coalesce(F.sum(f"__{name}").over(before), F.lit(0)).alias(f"__before_{name}") for name in sums])
    rows = rows.select("*", *[F.sum(f"__{name}").over(so_far).alias(f"__within_{name}") for name in sums])
    rows = rows.join(F.broadcast(stretches), "__stretch")
    return rows.select(*df.columns, *[(F.col(f"__before_{name}") + F.col(f"__within_{name}")).alias(name) for name in sums])
