"""Remove passages that occur more than once in a corpus.

A passage of ``WINDOW`` words is repeated if its words also start elsewhere.
Repeats are the deep internal nodes of the corpus's suffix tree, which is built
in parts, by prefix:

1. Every window has an anchor, the phrase of ``ANCHOR`` words in it with the
   least hash.  The words from the window's start to the end of its anchor are a
   prefix of varying length, and equal windows have equal prefixes.  So windows
   are dealt by anchor, and neighbours that share one travel as one segment.
2. Windows whose anchor occurs once are unique and need no tree.
3. Equal segments are counted, not kept.  The rest of each anchor's segments
   fit in memory; their suffixes are split word by word, top down, into a tree.
   Anchors too frequent for that get their windows' full length as prefix.
4. All windows that did not turn out unique are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import find_words, hash_shingles, hash_spans, text_chunks, white_space_table
from ledgerflow.llm.storage import written

WINDOW = 35
ANCHOR = 8
EDGE_WORDS = 5
#: Segments of one anchor that a task may hold, and anchors that may be named as larger.
GROUP_LIMIT = 10_000
NAMED_ANCHORS = 1_000_000
#: A run of window starts is one number: first start * 64 + count.
RUN_BITS = 6
BATCH_BYTES = 4 << 20

_NOT_SPACE = white_space_table()


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value in every run of ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


def _segments(data: np.ndarray, offsets: np.ndarray):
    """Runs of neighbouring windows with one anchor: (document, first start within
    it, count, anchor hash), and the words' start bytes, end bytes and hashes."""
    starts, ends, first_word = find_words(data, offsets, _NOT_SPACE)
    words = hash_spans(data, starts, ends)
    none = np.zeros(0, dtype=np.int64)
    if len(words) < WINDOW:
        return none, none, none, none.view(np.uint64), first_word, starts, ends, words
    phrases = hash_shingles(words, ANCHOR)
    anchor = _least_places(phrases, WINDOW - ANCHOR + 1)
    place = np.arange(len(anchor))
    doc = np.searchsorted(first_word, place, side="right") - 1
    whole = place + WINDOW <= first_word[doc + 1]
    place, doc, anchor = place[whole], doc[whole], anchor[whole]
    if len(place) == 0:
        return none, none, none, none.view(np.uint64), first_word, starts, ends, words
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
    count = np.diff(np.append(new, len(place)))
    return doc[new], place[new] - first_word[doc[new]], count, phrases[anchor[new]], first_word, starts, ends, words


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_chunks(batch.column(2)):
            doc, first, count, anchor, *_ = _segments(data, offsets)
            rows = pa.array(row + doc)
            columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
            columns += [pa.array(first << RUN_BITS | count), pa.array(anchor.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id_key", "digest", "run", "anchor"])


def _runs_of(column: pa.Array, row: int) -> np.ndarray:
    return np.asarray(column[row].values if column[row].is_valid else [], dtype=np.int64)


def _cut_segments(frequent: np.ndarray, text_name: str):
    """Emit the text of each segment that is not known to be unique."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(text_name)):
                doc, first, count, anchor, first_word, starts, ends, words = _segments(data, offsets)
                run = first << RUN_BITS | count
                open_run = np.ones(len(run), dtype=bool)
                for d, (a, b) in enumerate(zip(*np.searchsorted(doc, [np.arange(len(offsets) - 1), np.arange(1, len(offsets))]))):
                    open_run[a:b] = ~np.isin(run[a:b], _runs_of(batch.column("by_anchor"), row + d))
                key, begin = anchor, first_word[doc] + first
                if len(frequent):
                    often = open_run & np.isin(anchor, frequent)
                    each = np.repeat(np.flatnonzero(often), count[often])
                    nth = np.arange(len(each)) - np.repeat(np.cumsum(count[often]) - count[often], count[often])
                    # The windows of frequent anchors, each with its whole path as key.
                    path = hash_shingles(words, WINDOW)
                    key = np.concatenate([anchor, path[begin[each] + nth]])
                    run = np.concatenate([run, (first[each] + nth) << RUN_BITS | 1])
                    doc, begin = np.concatenate([doc, doc[each]]), np.concatenate([begin, begin[each] + nth])
                    open_run = np.concatenate([open_run & ~often, np.ones(len(each), dtype=bool)])
                    single = np.concatenate([np.zeros(len(anchor), dtype=bool), np.ones(len(each), dtype=bool)])[open_run]
                else:
                    single = np.zeros(int(open_run.sum()), dtype=bool)
                doc, begin, run, key = doc[open_run], begin[open_run], run[open_run], key[open_run]
                last = begin + (run & ((1 << RUN_BITS) - 1)) + WINDOW - 2
                text = data.tobytes()
                spans = zip(starts[begin].tolist(), ends[last].tolist(), single.tolist())
                pieces = [b"" if alone else text[a:b] for a, b, alone in spans]
                rows = pa.array(row + doc)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(run)]
                columns += [pa.array(key.view(np.int64)), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id_key", "digest", "run", "anchor", "segment"])

    return cut


def unique_suffixes(segments: pa.Array, group: np.ndarray, copies: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments and starts whose window occurs once in its group.

    Builds the groups' suffix trees top down to ``WINDOW`` words: each level
    splits every node by the next words, and a suffix alone in its node leaves.
    What is left at the bottom hangs under deep internal nodes and is repeated.
    """
    keys, starts = [], []
    row = np.repeat(np.arange(len(group)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    data = np.frombuffer(b"".join(segments), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in segments])])
    begin, end, first_word = find_words(data, offsets, _NOT_SPACE)
    labels = hash_shingles(hash_spans(data, begin, end), EDGE_WORDS)
    place, node = first_word[row] + nth, group[row]
    alive = np.arange(len(row))
    for depth in range(0, WINDOW, EDGE_WORDS):
        edge = np.empty(len(alive), dtype=[("node", np.int64), ("label", np.uint64)])
        edge["node"], edge["label"] = node[alive], labels[place[alive] + depth]
        order = np.lexsort((edge["label"], edge["node"]))
        edge = edge[order]
        new = np.append(True, edge[1:] != edge[:-1]) if len(edge) else np.zeros(0, dtype=bool)
        child = np.cumsum(new) - 1
        together = np.bincount(child, weights=copies[row[alive[order]]]) if len(edge) else np.zeros(0)
        alone = together[child] < 2
        leaving = alive[order[alone]]
        keys.append(row[leaving])
        starts.append(nth[leaving])
        alive = alive[order[~alone]]
        node[alive] = child[~alone]
    return np.concatenate(keys), np.concatenate(starts)


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unique windows of segments that arrive sorted by anchor."""

    def grow(table: pa.Table) -> pa.RecordBatch:
        anchor, copies, run = (table.column(c).to_numpy() for c in ("anchor", "copies", "run"))
        group = np.cumsum(np.append(False, anchor[1:] != anchor[:-1]))
        segments = table.column("segment").to_pylist()
        count = run & ((1 << RUN_BITS) - 1)
        whole = np.array([len(s) == 0 for s in segments], dtype=bool)  # keyed by their full path
        row, start = unique_suffixes(segments, group, copies, np.where(whole, 0, count))
        single = np.flatnonzero(whole & (copies == 1))
        row, start = np.concatenate([row, single]), np.concatenate([start, np.zeros(len(single), np.int64)])
        rows = pa.array(row)
        unique = (run[row] >> RUN_BITS) + start << RUN_BITS | 1
        columns = [table.column(c).combine_chunks().take(rows) for c in ("id_key", "digest")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(unique)], names=["id_key", "digest", "run"])

    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            # Whole anchors only; a batch may begin with more of the last one.
            anchor = batch.column(0).to_numpy()
            if size >= BATCH_BYTES:
                more = int(np.searchsorted(anchor != held[-1].column(0)[-1].as_py(), True))
                held.append(batch.slice(0, more))
                if more == batch.num_rows:
                    break
                yield grow(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(more)
            part = batch.slice(0, 5000)
            held.append(part)
            size += part.nbytes
            batch = batch.slice(5000)
    if held:
        yield grow(pa.Table.from_batches(held))


def _remove(text_name: str, columns_kept: list[str], keep_spacing: bool):
    """Drop the words of all windows that did not turn out unique.

    The others are joined by one space or, with ``keep_spacing``, keep what stands
    between them, with a line break for each passage cut out.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(text_name)):
                starts, ends, first_word = find_words(data, offsets, _NOT_SPACE)
                total, removed, kept = np.diff(first_word), [], []
                text = data.tobytes()
                for doc, (first, words) in enumerate(zip(first_word[:-1].tolist(), total.tolist())):
                    change = np.zeros(words + WINDOW + 1, dtype=np.int64)
                    if words >= WINDOW:
                        repeated = np.ones(words - WINDOW + 1, dtype=bool)
                        for column in ("by_anchor", "by_tree"):
                            runs = _runs_of(batch.column(column), row + doc)
                            length = runs & ((1 << RUN_BITS) - 1)
                            last = np.repeat((runs >> RUN_BITS) + length, length)
                            repeated[last - 1 - (np.arange(len(last)) - np.repeat(np.cumsum(length) - length, length))] = False
                        places = np.flatnonzero(repeated)
                        change[places] += 1
                        change[places + WINDOW] -= 1
                    keep = np.flatnonzero(np.cumsum(change)[:words] == 0)
                    removed.append(words - len(keep))
                    if keep_spacing and len(keep) == words:
                        kept.append(text[offsets[doc] : offsets[doc + 1]])
                        continue
                    begin, end = first + keep, first + keep
                    if keep_spacing and len(keep):
                        gap = np.diff(keep) > 1
                        begin, end = begin[np.append(True, gap)], end[np.append(gap, True)]
                    spans = zip(starts[begin].tolist(), ends[end].tolist())
                    kept.append((b"\n" if keep_spacing else b" ").join([text[a:b] for a, b in spans]))
                columns = [*(c.slice(row, len(kept)) for c in map(batch.column, columns_kept)), pa.array(kept, pa.binary()).cast(pa.string())]
                columns += [pa.array(total.astype(np.int64)), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    return remove


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that :func:`remove_repeated_passages` finds.

    Their columns stay as they are, whatever their names; white space outside the
    passages stays too, and each passage leaves a line break.  Documents of nothing
    but such passages go; NULL, empty and unaffected texts stay.
    """
    columns, place = docs.columns, docs.columns.index(text_col)
    result = _judged(docs, id_col, text_col, True).filter("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(f"c{place}"))
    return result.withColumn(f"c{place}", text).drop("kept_text", "n_words", "n_removed").toDF(*columns)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a 35-word passage found more than once.

    All copies go, the first included; passages are judged on the input.  Adds
    ``kept_text`` (the other words, joined by one space), ``n_words`` and
    ``n_removed`` to the documents.  NULL and short texts lose nothing; repeated
    rows are copies of each other.
    """
    return _judged(docs, id_col, text_col, False).toDF(*docs.columns, "kept_text", "n_words", "n_removed")


def _judged(docs: DataFrame, id_col: str, text_col: str, keep_spacing: bool) -> DataFrame:
    """The documents under the column names c0, c1, ..., with ``kept_text``, ``n_words`` and ``n_removed``."""
    columns = docs.columns
    renamed = [f"c{i}" for i in range(len(columns))]
    inner = [F.col(f"`{c}`").alias(new) for c, new in zip(columns, renamed)]
    text_name = renamed[columns.index(text_col)]
    text = F.col(f"`{text_col}`").cast("string")
    # A text and its id name a row well enough: in equal rows nothing is unique.
    keys = [F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(-1)).alias("id_key"), F.xxhash64(text).alias("digest")]
    texts = docs.select(*keys, *inner)

    anchors = texts.select("id_key", "digest", text_name).mapInArrow(
        _find_anchors, "id_key bigint, digest bigint, run bigint, anchor bigint"
    )
    counted = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("id_key").alias("id_key"), F.min("digest").alias("digest"), F.min("run").alias("run")
    )
    once = F.col("n") == 1
    counted = written(
        counted.filter(once | (F.col("n") > GROUP_LIMIT)).select(
            "n", "id_key", "digest", "run", F.when(~once, F.col("anchor")).alias("anchor")
        ),
        "anchors",
    )
    frequent = counted.filter("n > 1").orderBy(F.desc("n")).limit(NAMED_ANCHORS).select("anchor").toPandas()
    frequent = np.sort(frequent["anchor"].to_numpy(dtype=np.int64)).view(np.uint64)
    names = ["id_key", "digest"]
    unique = counted.filter(once).groupBy(*names).agg(F.collect_list("run").alias("by_anchor"))

    # Both readers of this join take all its columns, so that they share one shuffle of the texts.
    marked = texts.repartition(*names).join(unique, names, "left")
    segments = marked.mapInArrow(
        _cut_segments(frequent, text_name), "id_key bigint, digest bigint, run bigint, anchor bigint, segment binary"
    )
    distinct = segments.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min("id_key").alias("id_key"), F.min("digest").alias("digest"), F.min("run").alias("run")
    )
    # Rows of a segment with copies only serve comparison; others name their one place.
    found = (
        distinct.select("anchor", "segment", "copies", "id_key", "digest", "run")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_grow_trees, "id_key bigint, digest bigint, run bigint")
    )
    in_trees = found.groupBy(*names).agg(F.collect_list("run").alias("by_tree"))
    result = marked.join(in_trees, names, "left")
    fields = ", ".join(f"{new} {docs.schema[c].dataType.simpleString()}" for c, new in zip(columns, renamed))
    result = result.mapInArrow(
        _remove(text_name, renamed, keep_spacing), f"{fields}, kept_text string, n_words bigint, n_removed bigint"
    )
    return result.toDF(*renamed, "kept_text", "n_words", "n_removed")
