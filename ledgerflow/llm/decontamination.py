"""Find short test items inside long documents.

An item counts as contained when enough of its distinct five-word shingles occur
in the document.  Against a whole long document the MinHash similarity of a
short item vanishes, so items are partitioned by size and documents are cut
into overlapping windows, one set per size class.  Within a class the required
containment is a similarity of a quarter or more, which a few dozen MinHash
functions cannot miss.  Candidates are then verified on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import (
    find_words,
    hash_shingles,
    hash_spans,
    letter_digit_table,
    lower_case_table,
    text_chunks,
    whole_shingles,
)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FUNCTIONS = 48
BLOCK_BYTES = 8 << 20
#: Items with fewer shingles are looked up shingle by shingle.
LEAST_CLASS = 8
FILTER_BITS = 16

_LOWER = lower_case_table()
_WORD_BYTES = letter_digit_table()
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_shingles(text: bytes) -> set[bytes]:
    """The distinct five-word shingles of a lower-cased text.

    Words are runs of letters and digits; a text of fewer words has none.
    """
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    starts, ends, _ = find_words(data, np.array([0, len(data)]), _WORD_BYTES)
    text = data.tobytes()
    words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return {b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


def _hashed_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of a chunk, and each document's first one."""
    data = _LOWER[data]
    starts, ends, first_word = find_words(data, offsets, _WORD_BYTES)
    whole = whole_shingles(first_word, SHINGLE_WORDS)
    return hash_shingles(hash_spans(data, starts, ends), SHINGLE_WORDS)[whole], np.searchsorted(whole, first_word)


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [item_id for item_id, _ in items]
        self.shingles = [word_shingles(text) for _, text in items]
        # (class, function) -> MinHash value -> items; function -1 holds single shingles.
        self.values: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, (_, text) in enumerate(items):
            hashes, _ = _hashed_shingles(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
            hashes = np.unique(hashes)
            if len(hashes) == 0:
                continue
            if len(hashes) < LEAST_CLASS:
                for value in hashes.tolist():
                    self.values[0, -1][value].append(item)
                continue
            size = 1 << (len(hashes) - 1).bit_length()
            for function, factor in enumerate(_FACTORS):
                self.values[size, function][int((hashes * factor).min())].append(item)
        self.filters = {}
        for key, values in self.values.items():
            self.filters[key] = np.zeros(1 << FILTER_BITS, dtype=bool)
            self.filters[key][np.array(list(values), dtype=np.uint64) & np.uint64((1 << FILTER_BITS) - 1)] = True

    def _hits(self, key: tuple[int, int], minima: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows, by number, that share a MinHash value with an item."""
        low = (minima & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        for window in np.flatnonzero(self.filters[key][low]).tolist():
            for item in self.values[key].get(int(minima[window]), ()):
                yield window, item

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of (document, item) that share a MinHash value in some window."""
        found = set()
        if len(hashes) == 0:
            return found
        sizes = sorted({size for size, _ in self.values if size})
        if (0, -1) in self.values:
            for place, item in self._hits((0, -1), hashes):
                found.add((int(np.searchsorted(first, place, side="right")) - 1, item))
        for function, factor in enumerate(_FACTORS if sizes else ()):
            # Windows of three steps, each half as long as the largest item of the class.
            step = sizes[0] // 2
            minima = np.minimum.reduceat(hashes * factor, np.arange(0, len(hashes), step))
            for size in sizes:
                while step < size // 2:
                    minima, step = np.minimum.reduceat(minima, np.arange(0, len(minima), 2)), step * 2
                if (size, function) not in self.values:
                    continue
                windows = np.minimum(minima, np.append(minima[1:], minima[-1]))
                windows = np.minimum(windows, np.append(minima[2:], minima[-2:][:2])[: len(minima)])
                for window, item in self._hits((size, function), windows):
                    # A window may reach into the documents after the one it starts in.
                    last = min((window + 3) * step, len(hashes)) - 1
                    doc, end = np.searchsorted(first, [window * step, last], side="right") - 1
                    found.update((d, item) for d in range(int(doc), int(end) + 1))
        return found

    def contained(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item, containment) of every item contained in a text."""
        for row, offsets, data in text_chunks(texts):
            pairs = defaultdict(list)
            for doc, item in self.candidates(*_hashed_shingles(data, offsets)):
                pairs[doc].append(item)
            for doc, items in sorted(pairs.items()):
                there = word_shingles(data[offsets[doc] : offsets[doc + 1]].tobytes())
                for item in sorted(items):
                    share = len(self.shingles[item] & there) / len(self.shingles[item])
                    if share >= MIN_CONTAINMENT:
                        yield row + doc, item, share


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of bounded size, each small enough to send to every task."""
    items = items.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.filter("text IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes)
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(row[0], bytes(row[1])) for row in part.collect()]


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pairs of a document and a test item of which it contains at least four fifths.

    Returns ``doc_id``, ``item_id`` and ``containment``.  Items are searched in
    blocks of ``block_bytes``, each in one pass over the documents.  NULL and
    empty texts and items of fewer than five words match nothing; repeated rows
    give repeated pairs.
    """

    def search(index_items: list[tuple[int, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(index_items)
            for batch in batches:
                hits = list(index.contained(batch.column(1)))
                rows, found, shares = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array([index.ids[item] for item in found], pa.int64()),
                        pa.array(shares, pa.float64()),
                    ],
                    names=["doc_id", "item_id", "containment"],
                )

        return run

    texts = docs.select(F.col(doc_id).cast("bigint"), F.col(doc_text).cast("string"))
    schema = "doc_id bigint, item_id bigint, containment double"
    found = [
        texts.mapInArrow(search(block), schema) for block in _item_blocks(items, item_id, item_text, block_bytes)
    ]
    return reduce(DataFrame.unionAll, found, docs.sparkSession.createDataFrame([], schema))


def remove_contaminated(
    docs: DataFrame, items: DataFrame, doc_text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that contain no test item, with all their columns, whatever their names.

    NULL and empty texts stay, and so does everything if there are no items.
    """

    def clean(index_items: list[tuple[int, bytes]], place: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(index_items)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _, _ in index.contained(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        return run

    place = docs.columns.index(doc_text)
    for block in _item_blocks(items, item_id, item_text, BLOCK_BYTES):
        docs = docs.mapInArrow(clean(block, place), docs.schema)
    return docs
