"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole-number vectors, read from tables
instead of multiplied.  An anchor's components are taken eight at a time, and
the sums of all 256 subsets of each eight are tabulated.  A candidate's
components are cut into bits; the bits of one value for eight components form a
byte, which picks the right sum.  Adding the picked sums bit by bit, doubling
in between, gives the score.

Anchors and candidates meet in a grid of blocks, each a task of bounded size;
per anchor only the best few of each block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written
from ledgerflow.llm.vectors import vector_matrix

SCALE = 256
CANDIDATE_BLOCK = 8192
ANCHOR_BLOCK = 8192
# Anchors and candidates scored at once within a block, so that sums stay in the processor's cache.
ANCHORS_AT_ONCE = 256
CANDIDATES_AT_ONCE = 2048


def whole_numbers(matrix: np.ndarray) -> np.ndarray:
    """Components as ``floor(256 * x)``, limited to 62 bits."""
    return np.clip(np.floor(SCALE * matrix), -(2.0**62), 2.0**62).astype(np.int64)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bits of whole-number vectors, lowest first, as bytes of eight components each.

    The last plane holds the signs and counts negatively.
    """
    largest = int(np.abs(vectors).max(initial=0))
    planes = [np.packbits((vectors >> bit) & 1, axis=1, bitorder="little") for bit in range(largest.bit_length() + 1)]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components, the sum of every subset, per anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), dtype=np.int64)
    padded[:, : anchors.shape[1]] = anchors
    sums = np.zeros((groups, 256, len(anchors)), dtype=np.int64)
    for place in range(8):
        size = 1 << place
        sums[:, size : 2 * size] = sums[:, :size] + padded[:, place::8].T[:, None, :]
    return sums


def score(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns).

    Uses the narrowest whole numbers that hold every partial sum; scores beyond
    64 bits wrap around.
    """
    widest = int(np.abs(sums).max(axis=1).sum(axis=0).max(initial=0))
    narrow = next(kind for kind in (np.int16, np.int32, np.int64) if kind is np.int64 or widest <= np.iinfo(kind).max)
    wide = np.int32 if widest << len(planes) <= np.iinfo(np.int32).max else np.int64
    sums = sums.astype(narrow)
    total = np.zeros((planes.shape[1], sums.shape[2]), dtype=wide)
    plane, picked = (np.empty(total.shape, dtype=narrow) for _ in range(2))
    for number in range(len(planes) - 1, -1, -1):
        np.take(sums[0], planes[number, :, 0], axis=0, out=plane, mode="clip")
        for group in range(1, len(sums)):
            plane += np.take(sums[group], planes[number, :, group], axis=0, out=picked, mode="clip")
        total += total
        if number == len(planes) - 1:
            total -= plane
        else:
            total += plane
    return total


def _scored_parts(anchors: np.ndarray, planes: np.ndarray):
    """Scores of a block in parts, with the first anchor and first candidate of each."""
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[a : a + ANCHORS_AT_ONCE])
        for c in range(0, planes.shape[1], CANDIDATES_AT_ONCE):
            yield a, c, score(planes[:, c : c + CANDIDATES_AT_ONCE], sums)


def _usable(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows whose vectors have only finite components, with their whole numbers."""
    matrix = vector_matrix(table.column("vector"))
    finite = np.isfinite(matrix).all(axis=1)
    return table.filter(pa.array(finite)), whole_numbers(matrix[finite])


def _same_labels(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal for equal labels, for both tables."""
    both = pa.chunked_array([*anchors.column("label").chunks, *candidates.column("label").chunks], anchors.schema.field("label").type)
    codes = both.combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[: anchors.num_rows], codes[anchors.num_rows :]


def _first_of_each(group: np.ndarray, size: int) -> np.ndarray:
    """Places of the first ``size`` entries of each run of equal groups."""
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
    return np.flatnonzero(place < size)


def _best_positives(size: int):
    """Per anchor, the ``size`` highest scores among a block's rows of its label."""

    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, a_vectors = _usable(anchors)
        candidates, c_vectors = _usable(candidates)
        a_label, c_label = _same_labels(anchors, candidates)
        a_id, c_id = anchors.column("id").to_numpy(), candidates.column("id").to_numpy()
        found = [np.zeros((3, 0), dtype=np.int64)]
        for label in np.intersect1d(a_label, c_label):
            of_anchor, of_candidate = np.flatnonzero(a_label == label), np.flatnonzero(c_label == label)
            for a, c, scores in _scored_parts(a_vectors[of_anchor], bit_planes(c_vectors[of_candidate])):
                rows, columns = of_candidate[c : c + len(scores)], of_anchor[a : a + scores.shape[1]]
                keep = min(size + 1, len(scores))  # the anchor itself may be among them
                while True:
                    bound = np.partition(scores, len(scores) - keep, axis=0)[len(scores) - keep]
                    row, column = np.nonzero(scores >= bound)
                    other = c_id[rows[row]] != a_id[columns[column]]
                    row, column = row[other], column[other]
                    enough = np.bincount(column, minlength=len(columns)).min() >= size
                    if enough or keep == len(scores):
                        break
                    keep = min(4 * keep, len(scores))
                order = np.lexsort((c_id[rows[row]], -scores[row, column].astype(np.int64), column))
                row, column = row[order], column[order]
                first = _first_of_each(column, size)
                row, column = row[first], column[first]
                found.append(np.stack([columns[column], c_id[rows[row]], scores[row, column].astype(np.int64)]))
        anchor, other, points = np.concatenate(found, axis=1)
        return pa.table({"anchor": anchors.column("anchor").take(pa.array(anchor)), "other_id": other, "score": points})

    return best


def _best_negatives(size: int, lowest: int, highest: int):
    """Per anchor and positive, the ``size`` highest allowed scores among a block's rows of other labels."""

    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, a_vectors = _usable(anchors)
        candidates, c_vectors = _usable(candidates)
        a_label, c_label = _same_labels(anchors, candidates)
        c_id = candidates.column("id").to_numpy()
        # Least and greatest allowed score for each anchor's positives; none for missing ones.
        positives = anchors.column("positive_scores").to_pylist()
        most = max(map(len, positives), default=0)
        low = np.full((most, len(positives)), np.iinfo(np.int64).max)
        high = np.full((most, len(positives)), np.iinfo(np.int64).min)
        for anchor, points in enumerate(positives):
            for nth, value in enumerate(points):
                low[nth, anchor], high[nth, anchor] = -(-lowest * value // 100), highest * value // 100
        found = [np.zeros((4, 0), dtype=np.int64)]
        for a, c, scores in _scored_parts(a_vectors, bit_planes(c_vectors)):
            columns = slice(a, a + scores.shape[1])
            allowed = (scores >= low[:, columns].min(axis=0, initial=np.iinfo(np.int64).max)) & (
                scores <= high[:, columns].max(axis=0, initial=np.iinfo(np.int64).min)
            )
            row, column = np.nonzero(allowed)
            other = c_label[c + row] != a_label[a + column]
            row, column = row[other], column[other]
            points = scores[row, column].astype(np.int64)
            order = np.lexsort((c_id[c + row], -points, column))
            row, column, points = c + row[order], a + column[order], points[order]
            for nth in range(most):
                fit = np.flatnonzero((points >= low[nth, column]) & (points <= high[nth, column]))
                fit = fit[_first_of_each(column[fit], size)]
                found.append(np.stack([column[fit], np.full(len(fit), nth), c_id[row[fit]], points[fit]]))
        anchor, nth, other, points = np.concatenate(found, axis=1)
        return pa.table({"anchor": anchors.column("anchor").take(pa.array(anchor)), "nth": nth, "other_id": other, "score": points})

    return best


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring negatives in a band below the positive.

    Vectors count as ``floor(256 * x)`` per component; a score is the inner
    product with the anchor, and ties go to the smaller id.  An anchor's
    positives are its ``positives`` best rows of the same label, without those of
    its own id.  A negative has another label and a score between
    ``lowest_percent`` and ``highest_percent`` of the positive's.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component,
    take no part.  Repeated rows count each on their own.  Shorter vectors end in
    zeros.  Every anchor is scored against every row.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an empty table gives no rows.
    """
    columns = {"id": F.col(f"`{id_col}`").cast("bigint"), "vector": F.col(f"`{vector_col}`"), "label": F.col(f"`{label_col}`")}
    whole = F.lit(True)
    for column in columns.values():
        whole = whole & column.isNotNull()
    rows = vectors.filter(whole)
    named = [column.alias(name) for name, column in columns.items()]
    anchors = written(rows.filter(is_anchor).select(F.monotonically_increasing_id().alias("anchor"), *named), "anchors")
    columns_of_blocks = -(-rows.count() // CANDIDATE_BLOCK)
    rows_of_blocks = -(-anchors.count() // ANCHOR_BLOCK)
    across = F.explode(F.sequence(F.lit(0), F.lit(max(columns_of_blocks, 1) - 1))).alias("column")
    down = F.explode(F.sequence(F.lit(0), F.lit(max(rows_of_blocks, 1) - 1))).alias("row")
    dealt = rows.select(*named, F.pmod(F.monotonically_increasing_id(), F.lit(max(columns_of_blocks, 1))).cast("int").alias("column"))
    candidates = dealt.select("*", down).groupBy("row", "column")
    block = F.pmod(F.xxhash64("anchor"), F.lit(max(rows_of_blocks, 1))).cast("int").alias("row")

    def meet(anchors: DataFrame, best, schema: str) -> DataFrame:
        return anchors.select("*", block, across).groupBy("row", "column").cogroup(candidates).applyInArrow(best, schema)

    order = [F.desc("score"), "other_id"]
    near = meet(anchors, _best_positives(positives), "anchor bigint, other_id bigint, score bigint")
    near = near.withColumn("nth", F.row_number().over(Window.partitionBy("anchor").orderBy(*order)) - 1).filter(F.col("nth") < positives)
    near = written(near, "positives")
    ordered = F.sort_array(F.collect_list(F.struct("nth", "score")))
    scores = near.groupBy("anchor").agg(F.transform(ordered, lambda pair: pair["score"]).alias("positive_scores"))
    far = meet(
        anchors.join(scores, "anchor"),
        _best_negatives(negatives, lowest_percent, highest_percent),
        "anchor bigint, nth bigint, other_id bigint, score bigint",
    )
    rank = F.row_number().over(Window.partitionBy("anchor", "nth").orderBy(*order))
    far = far.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    near = near.select("anchor", "nth", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    result = far.join(near, ["anchor", "nth"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
    return result.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
