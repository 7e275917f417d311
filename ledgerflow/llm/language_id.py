"""Tell the language of texts by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKET_BITS = 14
#: Labelled texts to learn from, for all languages together.
TRAINING_ROWS = 50_000
#: Each language has at least so many of them, or all its texts.
LANGUAGE_ROWS = 100
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


def text_batches(column: pa.Array, chunk_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chunk_chars``, with the row of the first; NULL is empty."""
    first, held, size = 0, [], 0
    for text in column.to_pylist():
        held.append((text or "").lower())
        size += len(held[-1])
        if size >= chunk_chars:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order the buckets of all n-grams within the texts, and each text's first one."""
    ends = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    for order in ORDERS:
        count = max(0, len(codes) - order + 1)
        value = np.full(count, order, dtype=np.uint32)
        for place in range(order):
            value = (value ^ codes[place : place + count]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        inside = np.ones(count, dtype=bool)
        for back in range(1, order):
            places = ends[1:] - back
            inside[places[(places >= 0) & (places < count)]] = False
        kept = np.concatenate([[0], np.cumsum(inside)])
        yield (value[inside] & np.uint32((1 << BUCKET_BITS) - 1)).astype(np.int64), kept[np.minimum(ends, count)]


def _shares(counts: dict[str, int]) -> dict[str, float]:
    """The share of texts to learn from, for each language that has more than its part."""
    left, shares = TRAINING_ROWS, {}
    for done, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        part = max(left // (len(counts) - done), LANGUAGE_ROWS)
        if count > part:
            shares[lang] = part / count
        left -= min(count, part)
    return shares


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in each.

    Learns from the rows with text and language.  If there are more than
    ``TRAINING_ROWS``, languages with few texts are used whole, and the others
    have about equal numbers, chosen by hash.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    rows = rows.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(counts)
    if not langs:
        return [], np.zeros((0, len(ORDERS), 1 << BUCKET_BITS), dtype=np.float32)
    shares = _shares(counts)
    if shares:
        limits = F.create_map(*[F.lit(x) for lang, share in shares.items() for x in (lang, int(share * (1 << 30)))])
        limit = F.coalesce(limits[F.col("lang")], F.lit(1 << 30))
        # With the id in the hash, copies of a text are chosen one by one, not all or none.
        rows = rows.filter(F.pmod(F.xxhash64("id", "text", F.lit(1)), F.lit(1 << 30)) < limit)
    place = {lang: i for i, lang in enumerate(langs)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(langs), len(ORDERS) << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            lang = np.array([place[x] for x in batch.column(0).to_pylist()], dtype=np.int64)
            for first, texts in text_batches(batch.column(1)):
                for order, (buckets, ends) in enumerate(ngram_buckets(texts)):
                    rows = np.repeat(lang[first : first + len(texts)], np.diff(ends))
                    flat = np.bincount(rows << BUCKET_BITS | buckets, minlength=len(langs) << BUCKET_BITS)
                    found[:, order << BUCKET_BITS : (order + 1) << BUCKET_BITS] += flat.reshape(len(langs), -1)
        row, column = np.nonzero(found)
        arrays = [pa.array(row), pa.array(column), pa.array(found[row, column])]
        yield pa.RecordBatch.from_arrays(arrays, names=["lang", "bucket", "n"])

    seen = rows.select("lang", "text").mapInArrow(count, "lang bigint, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most one row per language and bucket.
    seen = seen.toPandas()
    matrix = np.full((len(langs), len(ORDERS), 1 << BUCKET_BITS), 0.5)
    matrix.reshape(len(langs), -1)[seen["lang"], seen["bucket"]] += seen["n"]
    return langs, np.log(matrix / matrix.sum(axis=2, keepdims=True)).astype(np.float32)


def identify_languages(
    docs: DataFrame, langs: list[str], matrix: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The most probable language of each whole text, and its probability.

    Returns ``doc_id``, ``lang_pred`` and ``score``.  A text that is NULL or has
    no letter is ``und`` with score 0, as is every text if no language is known.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, texts in text_batches(batch.column(1)):
                total = np.zeros((len(texts), max(1, len(langs))))
                for order, (buckets, ends) in enumerate(ngram_buckets(texts) if langs else ()):
                    for lang in range(len(langs)):
                        sums = np.concatenate([[0], np.cumsum(model.value[lang, order][buckets], dtype=np.float64)])
                        total[:, lang] += sums[ends[1:]] - sums[ends[:-1]]
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                for text, lang, score in zip(texts, best.tolist(), share.tolist()):
                    known = bool(langs) and any(map(str.isalpha, text))
                    names.append(langs[lang] if known else UNKNOWN)
                    scores.append(score if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
