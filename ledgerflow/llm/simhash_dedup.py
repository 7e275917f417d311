"""Group documents whose SimHash fingerprints differ in few bits.

Two 64-bit fingerprints that differ in at most three bits agree on two of five
blocks of bits, whichever bits differ.  Every pair of blocks therefore deals
the distinct fingerprints into shards by the bits of those blocks, and no link
is lost.  A BK-tree per shard finds the links: children hang under their parent
by their distance to it, and a search follows only the edges that can lead to a
fingerprint within the radius.  A shard too large for one tree is split into
parts, and one tree is built for every two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import find_words, lower_case_table, text_chunks, white_space_table
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import unused_name, written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_STARTS = (0, 13, 26, 39, 52, 64)
PART_SIZE = 4096

_LOWER = lower_case_table()
_NOT_SPACE = white_space_table()


def simhash(data: np.ndarray, offsets: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text of a chunk: a bit is set if it is set in over
    half of the XXH64 hashes of the text's lower-cased word shingles."""
    data = _LOWER[data]
    starts, ends, first_word = find_words(data, offsets, _NOT_SPACE)
    # The texts again with one space after each word, so that a shingle is a slice.
    sizes = ends - starts + 1
    places = np.concatenate([[0], np.cumsum(sizes)])
    packed = np.full(int(places[-1]), ord(" "), dtype=np.uint8)
    inside = np.ones(len(packed), dtype=bool)
    inside[places[1:] - 1] = False
    packed[inside] = data[_NOT_SPACE[data]]
    packed, places, digest = packed.tobytes(), places.tolist(), xxhash.xxh64_intdigest
    result = np.zeros(len(offsets) - 1, dtype=np.uint64)
    for doc, (first, last) in enumerate(zip(first_word[:-1].tolist(), first_word[1:].tolist())):
        if first == last:
            continue
        span = min(shingle_words, last - first)
        slices = zip(places[first : last - span + 1], places[first + span : last + 1])
        hashes = np.array([digest(packed[a : b - 1], HASH_SEED) for a, b in slices], dtype="<u8")
        ones = np.zeros(64, dtype=np.int64)
        for part in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
        result[doc] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return result


class BKTree:
    """Fingerprints in a tree whose edges carry the distance between child and parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        waiting = [(0, np.arange(1, len(values)))]
        while waiting:
            node, below = waiting.pop()
            if len(below):
                distance = np.bitwise_count(values[below] ^ values[node])
                for edge in np.unique(distance).tolist():
                    group = below[distance == edge]
                    self.children[node][edge] = int(group[0])
                    waiting.append((int(group[0]), group[1:]))

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every node with the queries, by place, that lie within the radius."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asking = waiting.pop()
            distance = np.bitwise_count(queries[asking] ^ self.values[node]).astype(np.int64)
            yield node, asking[distance <= radius]
            for edge, child in self.children[node].items():
                following = asking[abs(distance - edge) <= radius]
                if len(following):
                    waiting.append((child, following))


def linked_roots(values: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For each distinct fingerprint the place of the first one it is linked to,
    directly or through others of the same array."""
    root = np.arange(len(values))
    for node, near in BKTree(values).within(values, radius):
        roots = np.unique(root[np.append(near, node)])
        if len(roots) > 1:
            root[np.isin(root, roots[1:])] = roots[0]
    return root


def _shard_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each shard; rows arrive sorted by shard."""
    names = ["a", "b"]

    def links(shard: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]).any(axis=1)))
        size = np.diff(np.append(first, len(values)))
        pairs = first[size == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= MAX_BITS]
        left, right = [values[pairs]], [values[pairs + 1]]
        for start, count in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            group = values[start : start + count]
            root = linked_roots(group)
            linked = np.flatnonzero(root != np.arange(count))
            left.append(group[linked])
            right.append(group[root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], names=names)

    held = np.zeros((0, 4), dtype=np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
        if len(held):
            last = np.flatnonzero((held[:, :3] != held[-1, :3]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links(held[:cut, :3], held[:cut, 3].copy().view(np.uint64))
                held = held[cut:]
    if len(held):
        yield links(held[:, :3], held[:, 3].copy().view(np.uint64))


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within three bits of each other."""
    value = F.col("fingerprint")
    shards = []
    for number, blocks in enumerate(combinations(range(5), 2)):
        mask = sum((1 << BLOCK_STARTS[b + 1]) - (1 << BLOCK_STARTS[b]) for b in blocks)
        mask = mask - (1 << 64) if mask >> 63 else mask
        # The bits between the two blocks are zero, so the number fits beside them.
        shards.append(F.struct(F.lit(number).cast("bigint").alias("pair"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*shards)).alias("shard")).select("shard.*", "fingerprint")
    large = dealt.groupBy("pair", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > PART_SIZE)
    parts = F.coalesce(F.ceil(F.col("n") / PART_SIZE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = dealt.join(large, ["pair", "bits"], "left").withColumn("parts", parts).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    two_parts = (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("bigint").alias("two_parts")
    keys = ["pair", "bits", "two_parts"]
    dealt = dealt.select("pair", "bits", two_parts, "fingerprint")
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(_shard_links, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Each document's ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked when their fingerprints differ in at most three bits;
    the component id is the smallest document id reachable over links.  Equal
    fingerprints are one node, however many documents share them.  NULL and
    empty texts have fingerprint zero.  NULL ids are never the smallest; a group
    of only those has a NULL component id.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [simhash(data, offsets, shingle_words) for _, offsets, data in text_chunks(batch.column(1))]
            values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    marked = written(texts.mapInArrow(fingerprint, "doc_id bigint, fingerprint bigint"), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(link_fingerprints(distinct.select("fingerprint")))
    root = F.coalesce("root", "fingerprint").alias("root")
    nodes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root)
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(nodes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that repeat the kept id are the same document and stay; so do all
    documents without an id, as none of them can be named.  All columns are kept,
    whatever their names.  NULL and empty texts are copies of each other.
    """
    groups = group_near_duplicates(docs, id_col, text_col)
    kept_id = unused_name(docs, "kept_id")
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(kept_id)).distinct()
    named = docs.join(kept, F.col(f"`{id_col}`") == F.col(kept_id), "left_semi")
    return named.unionAll(docs.filter(F.col(f"`{id_col}`").isNull()))
