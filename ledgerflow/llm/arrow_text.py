"""Words and hashes of whole Arrow text columns as numpy arrays.

The functions work on the column's UTF-8 bytes, a bounded chunk of documents at
a time, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
HASH_BLOCK_BYTES = 1 << 18

# Odd multipliers for polynomial hashes modulo 2^64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def white_space_table() -> np.ndarray:
    """True for every byte that is not white space (0x20, 0x09 to 0x0D)."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letter_digit_table() -> np.ndarray:
    """True for ASCII letters, ASCII digits and all bytes of other characters."""
    table = np.zeros(256, dtype=bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = True
    table[0x80:] = True
    return table


def lower_case_table() -> np.ndarray:
    """Maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``chunk_bytes``.

    Yields the first row, the byte offsets of its documents (one more than
    documents) and the bytes.  NULL counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    rows = len(column)
    if rows == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's first word index
    (one more entry than documents).  Words never cross documents."""
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = table[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes.

    Spans are words as ``find_words`` gives them.  Each byte counts by its place
    within its word, so the only table is as long as the longest word of a block.
    """
    result = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BLOCK_BYTES, side="right")))
        begin, lengths = starts[first:last], ends[first:last] - starts[first:last]
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        values = _byte_values()[data[np.repeat(begin, lengths) + place]]
        values *= _powers(BYTE_BASE, int(lengths.max()))[place]
        result[first:last] = np.add.reduceat(values, before) + lengths.astype(np.uint64)
        first = last
    return mix(result)


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes.  Runs that
    cross documents are included; ``whole_shingles`` tells which to keep."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(length):
        total *= np.uint64(WORD_BASE)
        total += words[place : place + count]
    return mix(total)


def whole_shingles(first_word: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the shingles that lie within one document."""
    total = int(first_word[-1])
    if total < length:
        return np.zeros(0, dtype=np.int64)
    whole = np.ones(total, dtype=bool)
    for back in range(1, length):
        places = first_word[1:] - back
        whole[places[places >= first_word[:-1]]] = False
    return np.flatnonzero(whole[: total - length + 1])
