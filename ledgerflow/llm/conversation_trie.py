"""Shared beginnings of conversations as a prefix tree, measured along its Euler tour.

Conversations that begin with the same turns share the nodes of those turns, and
a cache of prefixes would process each node once instead of once per
conversation.  The tour walks around the tree and passes every node twice, on
an arc that enters it and one that leaves it.  What lies below a node lies
between its two arcs, so totals over subtrees of any shape become differences of
running totals along the tour.

The tour is a linked list spread over the cluster.  Its order is found by list
ranking: about a quarter of the arcs, no two of them neighbours, leave the list
in each round and hand their distance on, until the rest fits one task; then
they return in reverse order.  Long conversations and nodes with many children
are cut into bounded stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written
from ledgerflow.operators.joins import DEFAULT_HOT_ROWS, lookup
from ledgerflow.operators.numbering import number_rows_counted

WORD = r"[^\x20\x09-\x0D]+"
# Rows of one ordered stretch of a running total, and arcs that one task puts in order.
STRETCH = 1 << 18
LISTED_AT_ONCE = 1 << 18

KEY = ["depth", "key_a", "key_b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` in its conversation and the two-part key of the turns up to it.

    A key joins the hashes of its turns, each taken with its depth, by exclusive
    or; so the key before a turn is known from the turn itself.
    """
    ordered, total = number_rows_counted(turns, [F.col(c).asc_nulls_first() for c in ("conv", "turn", "hash_a", "hash_b")], "place")
    length = ordered.groupBy(F.col("conv").alias("of_conv")).agg(F.min("place").alias("first"), F.count("*").alias("length"))
    # No conversation can be hot when all together are smaller than the threshold.
    hot_rows = DEFAULT_HOT_ROWS if total >= DEFAULT_HOT_ROWS else None
    placed = lookup(ordered, length, "conv", "of_conv", "inner", hot_rows=hot_rows)
    placed = placed.withColumn("depth", F.col("place") - F.col("first") + 1)
    placed = placed.select(
        "conv", "depth", "length", "words",
        F.xxhash64("depth", "hash_a", "hash_b").alias("own_a"), F.xxhash64("hash_b", "depth", "hash_a").alias("own_b"),
        F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
    )
    so_far = Window.partitionBy("conv", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[F.bit_xor(f"own_{x}").over(so_far).alias(f"within_{x}") for x in "ab"])
    # What the earlier stretches of long conversations add: a row for every STRETCH turns at most.
    long = placed.filter(F.col("length") > STRETCH).groupBy("conv", "stretch").agg(*[F.bit_xor(f"own_{x}").alias(x) for x in "ab"])
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    long = long.select("conv", "stretch", *[F.bit_xor(x).over(earlier).alias(f"before_{x}") for x in "ab"])
    keyed = within.join(F.broadcast(long), ["conv", "stretch"], "left")
    for x in "ab":
        key = F.col(f"within_{x}").bitwiseXOR(F.coalesce(f"before_{x}", F.lit(0)))
        keyed = keyed.withColumn(f"key_{x}", key).withColumn(f"above_{x}", F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}")))
    return keyed.select("conv", "length", *KEY, "above_a", "above_b", "words")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, comma-joined; rows arrive sorted by node and id."""
    held, digest = None, None

    def result(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*KEY, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if key == held:
                digest.update(b",%d" % conv)
                continue
            if held:
                done.append((*held, digest.hexdigest()))
            held, digest = key, hashlib.sha256(b"%d" % conv)
        yield result(done)
    if held:
        yield result([(*held, digest.hexdigest())])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the arcs of a whole list, from the arc without a predecessor on."""
    batches = list(batches)
    table = pa.Table.from_batches(batches) if batches else None
    if table:
        arc, before = table.column("arc").to_numpy(), table.column("before").fill_null(-1).to_numpy()
        order = np.argsort(before)
        after = order[np.minimum(np.searchsorted(before[order], arc), len(arc) - 1)]  # wrong for the last arc only
        path, following, here = [], after.tolist(), int(order[0])
        for _ in range(len(arc)):
            path.append(here)
            here = following[here]
        steps = np.cumsum(table.column("distance").to_numpy()[path])
        yield pa.RecordBatch.from_arrays([pa.array(arc[path]), pa.array(steps)], names=["arc", "place"])


def rank_list(arcs: DataFrame) -> DataFrame:
    """The ``place``, from 0, of every ``arc`` of a linked list given by the arc ``before`` each (NULL: the first)."""
    distance = F.when(F.col("before").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    left = written(arcs.select("arc", "before", distance.alias("distance")), "tour")
    removed = []
    while left.count() > LISTED_AT_ONCE:
        # An arc leaves if its coin shows heads and that of the arc before it tails.
        heads, before_heads = (F.xxhash64(arc, F.lit(len(removed))) % 2 == 0 for arc in ("arc", "before"))
        leaves = F.col("before").isNotNull() & heads & ~before_heads
        gone = left.filter(leaves)
        removed.append(gone)
        gone = gone.select(F.col("arc").alias("gone"), F.col("before").alias("new_before"), F.col("distance").alias("more"))
        kept = left.filter(~leaves).join(gone, F.col("before") == F.col("gone"), "left")
        kept = kept.select(
            "arc", F.coalesce("new_before", "before").alias("before"), (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance")
        )
        left = written(kept, "tour")
    places = written(left.repartition(1).mapInArrow(_follow, "arc bigint, place bigint"), "places")
    for gone in reversed(removed):
        known = places.select(F.col("arc").alias("before"), "place")
        back = gone.join(known, "before").select("arc", (F.col("place") + F.col("distance")).alias("place"))
        places = written(places.unionAll(back), "places")
    return places


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs that enter (2 * node) and leave (2 * node + 1) each node, with the arc before.

    Children are visited in order of their numbers, in runs of bounded length.
    """
    runs = nodes.filter("parent IS NOT NULL").withColumn("run", F.shiftright("node", 33))
    lasts = runs.groupBy("parent", "run").agg(F.max("node").alias("last"))
    before_run = F.lag("last").over(Window.partitionBy("parent").orderBy("run")).alias("before_run")
    ordered = runs.select("node", "parent", "run", F.lag("node").over(Window.partitionBy("parent", "run").orderBy("node")).alias("sibling"))
    ordered = ordered.join(lasts.select("parent", "run", before_run), ["parent", "run"])
    entering = ordered.select(
        (F.col("node") * 2).alias("arc"),
        F.coalesce(F.coalesce("sibling", "before_run") * 2 + 1, F.col("parent") * 2).alias("before"),
    )
    root = nodes.filter("parent IS NULL").select((F.col("node") * 2).alias("arc"), F.lit(None).cast("bigint").alias("before"))
    last_child = F.coalesce(F.col("last_child") * 2 + 1, F.col("node") * 2).alias("before")
    return entering.unionAll(root).unionAll(nodes.select((F.col("node") * 2 + 1).alias("arc"), last_child))


def _subtree_totals(nodes: DataFrame, places: DataFrame, values: dict[str, Column]) -> DataFrame:
    """For each node the sum of each value over its subtree, itself included."""
    own = nodes.select("node", *[value.cast("bigint").alias(name) for name, value in values.items()])
    enters = F.col("arc") % 2 == 0
    arcs = places.select(F.shiftright("arc", 1).alias("node"), enters.alias("enters"), "place").join(own, "node")
    arcs = arcs.select("node", "enters", "place", *[F.when(F.col("enters"), F.col(v)).otherwise(F.lit(0)).alias(v) for v in values])
    arcs = arcs.withColumn("stretch", F.floor(F.col("place") / STRETCH))
    so_far = Window.partitionBy("stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = arcs.select("*", *[F.sum(v).over(so_far).alias(f"to_{v}") for v in values])
    # One row per stretch: few enough to be added up in order and sent everywhere.
    stretches = arcs.groupBy("stretch").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(F.lit(0)).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("stretch", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])
    running = running.join(F.broadcast(stretches), "stretch")
    # Up to the leaving arc, less what came before the entering one.
    signed = {v: F.col(f"before_{v}") + F.col(f"to_{v}") for v in values}
    return running.groupBy("node").agg(
        *[F.sum(F.when(F.col("enters"), F.col(v) - total).otherwise(total)).alias(v) for v, total in signed.items()]
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of a conversation: its first ``depth`` turns, by role and text.

    Turns are taken in order of their number, NULL first; equal numbers in one
    conversation follow a fixed order.  NULL roles and texts count as empty.  Turns
    without a conversation id take no part.  ``conversations`` may name further
    conversations, which have no turns.  The node of depth 0 belongs to all; an
    empty table has no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or below
    the node), ``saved_tokens`` (words that need no second processing at or below
    it) and ``ends_sha256`` (of the sorted, comma-joined ids of the conversations
    that end there).
    """
    conv = F.col(f"`{conv_col}`").cast("bigint").alias("conv")
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    hashes = [F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), text, role).alias("hash_b")]
    rows = turns.select(conv, F.col(f"`{turn_col}`").alias("turn"), *hashes, F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    members = written(_prefixes(rows.filter("conv IS NOT NULL")), "turns")

    everyone = members.filter("depth = 1").select("conv", "length")
    if conversations is not None:
        everyone = everyone.unionAll(conversations.select(conv, F.lit(0).cast("bigint")).filter("conv IS NOT NULL"))
    everyone = everyone.groupBy("conv").agg(F.max("length").alias("length"))
    none, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    members = everyone.select("conv", "length", zero, zero, zero, none, none, zero).toDF(*members.columns).unionAll(members)

    ends = members.filter("depth = length").select(*KEY, "conv").repartition(*KEY).sortWithinPartitions(*KEY, "conv")
    ends = ends.mapInArrow(_hash_ids, "depth bigint, key_a bigint, key_b bigint, ends_sha256 string")
    nodes = members.groupBy(*KEY).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("above_a", "above_b", "words")]
    )
    nodes = written(nodes.join(ends, KEY, "left"), "nodes")
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"),
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "above_a", "above_b"], "left")
    nodes = written(nodes.select("node", "parent", "parent_conv_id", "conv", "depth", "n_convs", "words", "ends_sha256"), "nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    children = children.agg(F.count("*").alias("n_children"), F.max("node").alias("last_child"))
    nodes = written(nodes.join(children, "node", "left"), "nodes")

    values = {"n_leaves": F.col("last_child").isNull().cast("int"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    totals = _subtree_totals(nodes, rank_list(_tour(nodes)), values)
    return nodes.join(totals, "node").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
