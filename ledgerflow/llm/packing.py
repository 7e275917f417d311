"""Pack token sequences of documents into as few fixed-length sequences as possible.

Pieces of one length are interchangeable, so the plan needs only how many
pieces each length has: at most ``capacity`` numbers, whatever the corpus size.
The driver plans on that histogram by linear grouping:

1. large lengths are sorted and cut into groups of equal cardinality, and each
   length counts as the longest of its group;
2. the few remaining sizes are packed by solving the configuration program
   (which combinations of sizes to use how often) by column generation;
3. the actual pieces take the places of their group; as they are shorter, some
   sequences end up with room, and those with more than a 256th are taken apart;
4. what is left over, then the small pieces, go where they fit best.

Spark numbers the pieces of each length, and each piece looks up its place.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written
from ledgerflow.llm.token_ids import ID_TYPE, text_encoder
from ledgerflow.operators.joins import fits_broadcast

GROUPS = 128
SMALL_SHARE = 4
KEPT_ROOM_SHARE = 256
CUT_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint"


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode whole documents, end each with ``end_id``, and cut those longer than ``capacity``.

    All pieces of a cut document but the first are full.  NULL texts count as
    empty.  ``task`` and ``place`` number the pieces of each length within a task.
    ``with_ids`` adds each piece's token ids as little-endian 32-bit numbers.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = text_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), task, places[length], part)[:columns])
                    places[length] += 1
                    start, piece = start + length, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            values = list(zip(*rows)) or [[]] * columns
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(values, types)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place", *(["ids"] if with_ids else [])]
    columns = len(names)
    schema = CUT_SCHEMA + (", ids binary" if with_ids else "")
    return docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string")).mapInArrow(cut, schema)


def group_lengths(lengths: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int]]]:
    """Cut (length, count) runs, longest first, into groups of equal cardinality."""
    share = max(1, -(-sum(count for _, count in lengths) // groups))
    result, room = [[]], share
    for length, count in lengths:
        while count:
            if room == 0:
                result.append([])
                room = share
            taken = min(count, room)
            result[-1].append((length, taken))
            count, room = count - taken, room - taken
    return [group for group in result if group]


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of sizes within the capacity."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    by_size = np.argsort(sizes, kind="stable")
    sorted_sizes, sorted_values = sizes[by_size], values[by_size]
    fitting = np.searchsorted(sorted_sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            totals = best[room - sorted_sizes[: fitting[room]]] + sorted_values[: fitting[room]]
            top = int(totals.argmax())
            if totals[top] > best[room] + 1e-12:
                best[room], choice[room] = totals[top], by_size[top]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], counts


def solve_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of sizes, and how often to use each without exceeding the demand.

    Column generation on the linear program; fractions are rounded down.
    """
    kinds = len(sizes)
    columns = np.diag(np.floor(capacity / sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ demand
    for _ in range(30 * kinds):
        prices = inverse.sum(axis=0)
        value, counts = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if value < 1 + 1e-5:
            break
        change = inverse @ counts
        rising = change > 1e-9
        ratios = np.full(kinds, np.inf)
        ratios[rising] = np.maximum(amounts[rising], 0) / change[rising]
        leaving = int(ratios.argmin())
        amounts -= ratios[leaving] * change
        amounts[leaving] = ratios[leaving]
        columns[:, leaving] = counts
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    used, left = [], demand.astype(np.int64).copy()
    for column, amount in sorted(zip(columns.T, amounts), key=lambda x: -x[1]):
        counts = column.astype(np.int64)
        times = int(min(np.floor(max(amount, 0) + 1e-6), (left[counts > 0] // counts[counts > 0]).min()))
        if times > 0:
            used.append((counts, times))
            left -= times * counts
    return used


class _Bins:
    """Sequences with the same contents, by free room: lists of [contents, count]."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[list]] = defaultdict(list)

    def add(self, contents: tuple, room: int, count: int) -> None:
        if count:
            self.by_room[room].append([contents, count])

    def release(self, room: int) -> Counter:
        """Take apart the sequences with more free room; returns their pieces by length."""
        pieces = Counter()
        for free in [r for r in self.by_room if r > room]:
            for contents, count in self.by_room.pop(free):
                for length, times in contents:
                    pieces[length] += times * count
        return pieces

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces of one length where the least room stays free, else into new sequences."""
        for room in sorted(r for r in self.by_room if r >= length):
            each = room // length
            while count and self.by_room[room]:
                contents, bins = self.by_room[room].pop()
                full = min(bins, count // each)
                self.add((*contents, (length, each)), room - each * length, full)
                count, bins = count - full * each, bins - full
                if bins and count:
                    self.add((*contents, (length, count)), room - count * length, 1)
                    count, bins = 0, bins - 1
                if bins:
                    self.by_room[room].append([contents, bins])
                    break
            if not count:
                return
        each = self.capacity // length
        self.add(((length, each),), self.capacity - each * length, count // each)
        if count % each:
            self.add(((length, count % each),), self.capacity - count % each * length, 1)


def _substitute(bins: _Bins, groups: list[list[list[int]]], counts: np.ndarray, times: int) -> None:
    """Fill ``times`` sequences of one configuration with the next actual pieces of its groups."""
    slots = [(groups[i], int(n)) for i, n in enumerate(counts) if n]
    while times:
        same = min(times, min(runs[-1][1] // n for runs, n in slots))
        contents = []
        for runs, n in slots:
            need = n
            while need:
                length, there = runs[-1]
                taken = n * same if same else min(need, there)
                contents.append((length, n if same else taken))
                need -= n if same else taken
                runs[-1][1] -= taken
                if not runs[-1][1]:
                    runs.pop()
        bins.add(tuple(contents), bins.capacity - sum(length * n for length, n in contents), max(1, same))
        times -= max(1, same)


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> np.ndarray:
    """Where the pieces of each length go.

    Rows of (length, first number, count, first sequence, offset): the pieces of
    that length with numbers from ``first number`` on go to consecutive
    sequences, each at the same offset.
    """
    runs = sorted(((n, c) for n, c in histogram.items() if c), reverse=True)
    small = capacity // SMALL_SHARE
    bins = _Bins(capacity)
    grouped = group_lengths([run for run in runs if run[0] > small], groups)
    if grouped:
        sizes = np.array([group[0][0] for group in grouped])
        demand = np.array([sum(count for _, count in group) for group in grouped], dtype=float)
        pieces = [[list(run) for run in reversed(group)] for group in grouped]
        for counts, times in solve_configurations(sizes, demand, capacity):
            _substitute(bins, pieces, counts, times)
        left = Counter(bins.release(capacity // KEPT_ROOM_SHARE))
        for group in pieces:
            for length, count in group:
                left[length] += count
        for length, count in sorted(left.items(), reverse=True):
            bins.best_fit(length, count)
    for length, count in runs:
        if length <= small:
            bins.best_fit(length, count)
    plan, sequence, numbers = [], 0, Counter()
    for room in sorted(bins.by_room):
        for contents, count in bins.by_room[room]:
            offset = 0
            for length, times in contents:
                for _ in range(times):
                    plan.append((length, numbers[length], count, sequence, offset))
                    numbers[length] += count
                    offset += length
            sequence += count
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from ``cut_documents``.

    ``pieces`` must give the same ``task`` and ``place`` each time it is read,
    as a written table does.
    """
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks")).collect()
    histogram = {r["length"]: r["n"] for r in lengths}
    plan = plan_packing(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    first_row = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
    before = sizes.select(
        "length",
        "task",
        F.expr(
            "coalesce(sum(n) OVER (PARTITION BY length ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        ).alias("before"),
    )
    # Piece numbers stay below 2^40, so length and number make one sorted key.
    keys = plan[:, 0] << 40 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            row = np.maximum(np.searchsorted(keys, length << 40 | number, side="right") - 1, first_row[length])
            sequence = plan[row, 3] + number - plan[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(plan[row, 4]), *batch.columns[6:]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *ids],
            )

    ids = ["ids"] if "ids" in pieces.columns else []
    if fits_broadcast(before, sum(r["tasks"] for r in lengths)):
        before = F.broadcast(before)  # leaves the pieces where they are
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("number"), *ids
    )
    return numbered.mapInArrow(
        place,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
        + (", ids binary" if ids else ""),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Cut whole documents into pieces and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with its ``sequence_id`` and gapless ``offset``
    there.  NULL and empty texts are documents of just the end id; repeated rows
    are packed once each.  ``with_ids`` adds the token ids of each piece: those of a
    sequence, in order of ``offset``, make its training example.
    """
    return pack_pieces(written(cut_documents(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids), "pieces"), capacity)
