"""Token ids on disk as wavelet matrices.

Documents are encoded in id order and cut into shards of whole documents.  A
shard stores its ids as one bit-plane per id bit, with running counts of ones,
so a reader can fetch single tokens, count a token or find its occurrences
without unpacking the shard.  Shards are rows of Parquet files, so any store
that Spark can write to will do and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.token_ids import ID_TYPE, text_encoder

MAGIC = b"WVM1"
BLOCK_BITS = 512
SHARD_TOKENS = 1 << 21
#: Occurrences of a token that a task returns at a time.
FOUND_ROWS = 10_000

SHARD_SCHEMA = (
    "part int, shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, tokens binary"
)
_SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("tokens", pa.binary()),
    ]
)


class WaveletMatrix:
    """A sequence of ids with access, counting and occurrence lookup.

    Plane 0 holds the highest bit of every id.  Each further plane holds the
    next bit, in the order that results from moving all zeros of the plane
    before it to the front.
    """

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], ones: list[np.ndarray]):
        self.size, self._zeros, self._planes, self._ones = size, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for bit in range(depth - 1, -1, -1):
            plane = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            packed = np.packbits(plane, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % (BLOCK_BITS // 8), np.uint8)])
            per_block = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
            planes.append(packed)
            ones.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32))
            left, right = ids.take(np.flatnonzero(~plane)), ids.take(np.flatnonzero(plane))
            zeros.append(len(left))
            ids = np.concatenate([left, right])
        return cls(int(len(ids)), zeros, planes, ones)

    def to_bytes(self) -> bytes:
        head = struct.pack(f"<4sBQ{len(self._zeros)}Q", MAGIC, len(self._zeros), self.size, *self._zeros)
        return b"".join([head, *(part.tobytes() for pair in zip(self._ones, self._planes) for part in pair)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, depth, size = struct.unpack_from("<4sBQ", data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at = struct.calcsize("<4sBQ")
        zeros = list(struct.unpack_from(f"<{depth}Q", data, at))
        at += 8 * depth
        blocks = -(-size // BLOCK_BITS)
        planes, ones = [], []
        for _ in range(depth):
            ones.append(np.frombuffer(data, np.dtype("<u4"), blocks + 1, at))
            at += 4 * (blocks + 1)
            planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at))
            at += blocks * BLOCK_BITS // 8
        return cls(size, zeros, planes, ones)

    def _ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK_BITS)
        count = int(self._ones[level][block])
        if rest:
            first = block * BLOCK_BITS // 8
            bits = int.from_bytes(self._planes[level][first : first + BLOCK_BITS // 8].tobytes(), "little")
            count += (bits & ((1 << rest) - 1)).bit_count()
        return count

    def _place_of(self, level: int, bit: int, number: int) -> int:
        """The place of the plane's zero or one with that number, from 0."""
        ones = self._ones[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = int(np.searchsorted(before, number, side="right")) - 1
        first = block * BLOCK_BITS // 8
        bits = np.unpackbits(self._planes[level][first : first + BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[number - before[block]])

    def access(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self._zeros):
            ones = self._ones_before(level, place)
            bit = self._ones_before(level, place + 1) - ones
            value = value << 1 | bit
            place = zeros + ones if bit else place - ones
        return value

    def _range_of(self, token: int, stop: int) -> tuple[int, int]:
        first, last, depth = 0, stop, len(self._zeros)
        if token < 0 or token >> depth:
            return 0, 0
        for level, zeros in enumerate(self._zeros):
            a, b = self._ones_before(level, first), self._ones_before(level, last)
            first, last = (zeros + a, zeros + b) if token >> (depth - 1 - level) & 1 else (first - a, last - b)
        return first, last

    def count(self, token: int, stop: int | None = None) -> int:
        """How often an id occurs before ``stop``, by default in the whole sequence."""
        first, last = self._range_of(token, self.size if stop is None else stop)
        return last - first

    def find(self, token: int, number: int) -> int:
        """The place of an id's occurrence with that number, from 0."""
        first, last = self._range_of(token, self.size)
        if not 0 <= number < last - first:
            raise IndexError(number)
        place, depth = first + number, len(self._zeros)
        for level in range(depth - 1, -1, -1):
            bit = token >> (depth - 1 - level) & 1
            place = self._place_of(level, bit, place - self._zeros[level] if bit else place)
        return place

    def decode(self) -> np.ndarray:
        """All ids in order."""
        depth = len(self._zeros)
        ids = np.zeros(self.size, dtype=np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth - 1, -1, -1):
            plane = np.unpackbits(self._planes[level], count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(ids)
            upper[np.flatnonzero(~plane)] = ids[: self._zeros[level]]
            upper[np.flatnonzero(plane)] = ids[self._zeros[level] :] | ids.dtype.type(1 << (depth - 1 - level))
            ids = upper
        return ids


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every document and write the ids as wavelet shards in ascending id order.

    Each document ends with ``end_id``.  NULL texts count as empty.  Rows with
    equal ids are ordered by their text's hash; NULL ids come first.  A shard
    takes whole documents until it has ``shard_tokens`` ids.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        shard, start, ids, lengths, held = 0, 0, [], [], []

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), dtype=ID_TYPE)
            values = [part, shard, start, len(tokens), ids, lengths, WaveletMatrix.build(tokens).to_bytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in zip(values, _SHARD_ARROW)], schema=_SHARD_ARROW
            )

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoder.encode(text.as_py()) + end
                ids.append(doc_id)
                lengths.append(len(tokens) // 4)
                held.append(tokens)
                size += len(tokens) // 4
                if size >= shard_tokens:
                    yield row()
                    shard, start, size, ids, lengths, held = shard + 1, start + size, 0, [], [], []
        if ids:
            yield row()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first(), tie)
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), tie)
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def _placed_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a token store, with ``start`` counted from the store's first id."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per written partition, so the running total stays small.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select(
        "part", F.expr("coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("base")
    )
    return shards.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, tokens = (batch.column(i)[row].as_py() for i in range(4))
                ids = WaveletMatrix.from_bytes(tokens).decode().astype(ID_TYPE)
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64).tobytes())
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), binary.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return _placed_shards(spark, path).select("start", "doc_ids", "lengths", "tokens").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def tokens_at(spark: SparkSession, path: str, places: DataFrame, place_col: str = "place") -> DataFrame:
    """``place`` and ``token`` for each distinct place, counted over the whole store from 0.

    Shards are looked into without unpacking them.  NULL places and those outside
    the store give no row.
    """
    shards = _placed_shards(spark, path)
    stop = F.col("start") + F.col("n_tokens") - 1
    # A shard lies in every range of ``SHARD_TOKENS`` places that it reaches into.
    ranges = shards.filter("n_tokens > 0").select(
        "part", "shard", "start", stop.alias("stop"), F.explode(F.sequence(F.floor(F.col("start") / SHARD_TOKENS), F.floor(stop / SHARD_TOKENS))).alias("range")
    )
    wanted = places.select(F.col(place_col).cast("bigint").alias("place")).distinct()
    wanted = wanted.withColumn("range", F.floor(F.col("place") / SHARD_TOKENS)).join(ranges, "range").filter("place BETWEEN start AND stop")
    # Distinct places of a shard are never more than its ids.
    wanted = wanted.groupBy("part", "shard").agg(F.collect_list(F.col("place") - F.col("start")).alias("within"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, within, tokens in zip(*(batch.column(i) for i in range(3))):
                matrix, within = WaveletMatrix.from_bytes(tokens.as_py()), within.as_py()
                found = [pa.array([start.as_py() + place for place in within], pa.int64()), pa.array(map(matrix.access, within), pa.int64())]
                yield pa.RecordBatch.from_arrays(found, names=["place", "token"])

    return shards.join(wanted, ["part", "shard"]).select("start", "within", "tokens").mapInArrow(look_up, "place bigint, token bigint")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``token`` and ``n``, how often it occurs in the store, for each distinct id given."""
    wanted = sorted(set(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0):
                matrix = WaveletMatrix.from_bytes(shard.as_py())
                counts = [pa.array(wanted, pa.int64()), pa.array(map(matrix.count, wanted), pa.int64())]
                yield pa.RecordBatch.from_arrays(counts, names=["token", "n"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("tokens")
    none = spark.createDataFrame([(token, 0) for token in wanted], "token bigint, n bigint")
    return shards.mapInArrow(count, "token bigint, n bigint").unionByName(none).groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``place`` of every occurrence of an id, counted over the whole store from 0."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, shard in zip(batch.column(0), batch.column(1)):
                matrix, start = WaveletMatrix.from_bytes(shard.as_py()), start.as_py()
                count = matrix.count(token)
                for first in range(0, count, FOUND_ROWS):
                    places = [start + matrix.find(token, i) for i in range(first, min(count, first + FOUND_ROWS))]
                    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64())], names=["place"])

    return _placed_shards(spark, path).select("start", "tokens").mapInArrow(find, "place bigint")
