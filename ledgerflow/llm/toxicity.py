"""Score toxicity with a classifier learned from toxic and unlabelled texts.

Only some toxic texts are known, and the rest of the corpus holds more.  The
risk of taking unlabelled texts as clean is corrected by the share of toxic ones
among them, and kept from falling below zero, where it would reward overfitting
(non-negative positive-unlabelled learning).

Evidence is a word in a text, or a stem that begins many of its words: languages
that inflect and compound hide one insult in many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import find_words, hash_spans, letter_digit_table, lower_case_table, text_chunks

BUCKET_BITS = 20
#: Texts to learn from.
TOXIC_ROWS = 6_000
UNLABELLED_ROWS = 14_000
#: The first bytes of a word, and the share of a text's words that must begin with them.
STEM_BYTES = 6
STEM_SHARE = 0.01
#: A word is evidence if it is in at least so many known toxic texts, and its
#: share there is at least so many times its share among all texts, and some
#: standard deviations above it.  How many is chosen by cross-validation.
MIN_TEXTS = 3
MIN_LIFT = 2.5
DEVIATIONS = (5.0, 3.0, 8.0)
FOLDS = 3
STEPS = 400
RATE = 0.1
SHRINK = 1e-5

#: Keeps the buckets of stems apart from those of equal words.
STEM_SALT = 0x55555

_LOWER = lower_case_table()
_WORD_BYTES = letter_digit_table()


def find_evidence(data: np.ndarray, offsets: np.ndarray, telling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each text's distinct words and frequent stems, in text order.

    With ``telling``, only buckets for which it is not zero.
    """
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, _WORD_BYTES)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for stops, salt, share in ((ends, 0, 0.0), (np.minimum(ends, starts + STEM_BYTES), STEM_SALT, STEM_SHARE)):
        buckets = (hash_spans(data, starts, stops) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) ^ salt
        pairs = text << BUCKET_BITS | buckets
        pairs, counts = np.unique(pairs if telling is None else pairs[telling[buckets] != 0], return_counts=True)
        found.append(pairs[counts >= share * sizes[pairs >> BUCKET_BITS]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _evidence_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = []
        for _, offsets, data in text_chunks(batch.column(1)):
            text, buckets = find_evidence(data, offsets)
            ends = np.searchsorted(text, np.arange(len(offsets)))
            words += [buckets[a:b].astype("<i4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["toxic", "words"])


def _some(rows: DataFrame, limit: int, *by: str) -> DataFrame:
    """About ``limit`` rows chosen by a hash of the columns ``by``, or all if there are fewer."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*by, F.lit(2)), F.lit(1 << 30)) < int(limit / count * (1 << 30)))


def fit_weights(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, threshold: float = 0.5
) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets of telling words, their weights and the bias.

    How far a word must stand out is what does best on texts left out of the
    fit.  Clean texts are not known, so the measure is the squared share of toxic
    texts found, over the share of all texts that reach ``threshold``.
    """
    # Copies of a text share a fold, so none is judged by a fit that has seen it.
    folds = [np.array([int(text.sum()) % FOLDS for text in texts]) for texts in (toxic, unlabelled)]

    def value(min_deviations: float) -> float:
        reached = [[], []]
        for fold in range(FOLDS):
            seen = [[t for t, f in zip(texts, of) if f != fold] for texts, of in zip((toxic, unlabelled), folds)]
            telling, values, bias = _fit(*seen, prior, min_deviations)
            weights = np.zeros(1 << BUCKET_BITS)
            weights[telling] = values
            least = np.log(threshold / (1 - threshold)) - bias
            for hits, texts, of in zip(reached, (toxic, unlabelled), folds):
                hits += [weights[t].sum() >= least for t, f in zip(texts, of) if f == fold]
        found, flagged = (sum(hits) / max(1, len(hits)) for hits in reached)
        return found**2 / max(flagged, 1 / max(1, len(unlabelled)))

    return _fit(toxic, unlabelled, prior, max(DEVIATIONS, key=value))


def _fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, min_deviations: float
) -> tuple[np.ndarray, np.ndarray, float]:
    in_toxic = np.bincount(np.concatenate([np.zeros(0, np.int64), *toxic]), minlength=1 << BUCKET_BITS)
    in_all = np.bincount(np.concatenate([np.zeros(0, np.int64), *unlabelled]), minlength=1 << BUCKET_BITS)
    usual = (in_all + 1) / (len(unlabelled) + 2)
    expected = len(toxic) * usual
    deviations = (in_toxic - expected) / np.sqrt(np.maximum(expected * (1 - usual), 1e-9))
    telling = (in_toxic >= MIN_TEXTS) & (in_toxic >= MIN_LIFT * expected) & (deviations >= min_deviations)
    telling = np.flatnonzero(telling)
    place = np.full(1 << BUCKET_BITS, -1)
    place[telling] = np.arange(len(telling))
    groups = []
    for texts in (toxic, unlabelled):
        columns = [place[text][place[text] >= 0] for text in texts]
        rows = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
        groups.append((rows, np.concatenate([np.zeros(0, np.int64), *columns]), max(1, len(texts))))
    weights = np.zeros(len(telling) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def outputs(group):
        rows, columns, count = group
        return 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[columns], count) + weights[-1], -30, 30)))

    def gradient(group, errors):
        rows, columns, count = group
        return np.append(np.bincount(columns, errors[rows], len(telling)), errors.sum()) / count

    for step in range(1, STEPS + 1):
        known, others = outputs(groups[0]), outputs(groups[1])
        # The sigmoid loss is bounded, so a few sure texts cannot outweigh the rest.
        slope = [values * (1 - values) for values in (known, others)]
        clean_risk = others.mean() - prior * known.mean()
        clean = gradient(groups[1], slope[1]) - prior * gradient(groups[0], slope[0])
        change = clean - prior * gradient(groups[0], slope[0]) if clean_risk >= 0 else -clean
        change[:-1] += SHRINK * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.999 * square + 0.001 * change**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return telling, weights[:-1], float(weights[-1])


def learn_toxicity(
    labels: DataFrame,
    corpus: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    threshold: float = 0.5,
) -> tuple[np.ndarray, float]:
    """A weight for each word bucket, and the bias.

    ``labels`` names the known toxic documents and gives the share of toxic ones;
    ``corpus`` holds their texts and others, whose labels are not looked at.  At
    most about ``TOXIC_ROWS`` and ``UNLABELLED_ROWS`` are used.  ``threshold`` is the
    score from which texts will be taken as toxic.  Without toxic examples every
    text scores low.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
    texts = corpus.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Choosing ids first bounds what is broadcast, and no text is shuffled.
    chosen = _some(labels.filter("toxic = 1 AND id IS NOT NULL").select("id").distinct(), TOXIC_ROWS, "id")
    known = texts.join(F.broadcast(chosen), "id", "left_semi")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(share, 0.001), 0.5)
    samples = []
    for toxic, rows, limit in ((1, known, TOXIC_ROWS), (0, texts, UNLABELLED_ROWS)):
        # With the id in the hash, copies of a text are chosen one by one, not all or none.
        rows = _some(rows, limit, "id", "text").select(F.lit(toxic).alias("toxic"), "text")
        rows = rows.mapInArrow(_evidence_of_texts, "toxic int, words binary")
        samples.append([np.frombuffer(row["words"], dtype="<i4").astype(np.int64) for row in rows.collect()])
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    telling, values, bias = fit_weights(*samples, prior, threshold)
    weights[telling] = values
    return weights, bias


def _score_texts(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability for each text; each distinct piece of evidence counts once."""
    scores = np.full(len(column), bias)
    for row, offsets, data in text_chunks(column):
        text, bucket = find_evidence(data, offsets, weights)
        scores[row : row + len(offsets) - 1] += np.bincount(text, weights[bucket], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def score_toxicity(docs: DataFrame, weights: np.ndarray, bias: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL scores like an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _score_texts(batch.column(1), model.value, bias)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(score, "doc_id bigint, score double")


def remove_toxic(docs: DataFrame, weights: np.ndarray, bias: float, threshold: float, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns, whatever their names.

    NULL and empty texts score like a text without any telling word.
    """
    model, place = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score_texts(batch.column(place), model.value, bias) < threshold))

    return docs.mapInArrow(clean, docs.schema)
