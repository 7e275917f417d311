"""Find license notices in documents by diagonal voting.

Every pair of consecutive words of a text is hashed and looked up among the
word pairs of known notices.  A match of text place and notice place votes for
their difference, the diagonal.  A notice that stands in the text word for word
puts all its votes on one diagonal; a changed word moves the rest to a
neighbouring one, so near diagonals are merged before a span is judged.
"""

from __future__ import annotations

import string

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written

# Phrases reported wherever their words stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual wordings of license notices, with the label of the license.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
}

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SHARE = 0.8
MAX_SHIFT = 2


def _pair_hash(first: str, second: str) -> int:
    """What xxhash64(first, second) gives in Spark."""
    value = xxhash.xxh64_intdigest(second.encode(), xxhash.xxh64_intdigest(first.encode(), 42))
    return value - (1 << 64) if value >> 63 else value


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """License phrases and notices of each document.

    Words are runs of letters and digits, with A-Z in lower case.  Returns
    ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the first and last of them), ``base_labels``, ``labels``
    (with those of notices) and ``score``, the best share of a notice found.
    NULL and empty texts have no words; repeated rows are reported once each.
    """
    spark = docs.sparkSession
    templates = [
        (number, label, base, place, len(words), _pair_hash(*words[place : place + 2]), *words[place : place + 2])
        for number, (text, label, base) in enumerate(
            [*((t, n, True) for t, n in phrases.items()), *((t, n, False) for t, n in notices.items())]
        )
        for words in [text.split()]
        for place in range(len(words) - 1)
    ]
    known = sorted({t[5] for t in templates})
    pairs = spark.createDataFrame(
        templates,
        "template int, label string, base boolean, place int, length int, hash bigint, word string, next_word string",
    )

    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lower, WORD_BREAKS), "")
    texts = docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))

    def pair(i):
        return F.xxhash64(F.get("words", i), F.get("words", i + 1))

    places = F.when(F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2))
    matches = F.transform(
        F.filter(places, lambda i: pair(i).isin(known)),
        lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"), F.get("words", i + 1).alias("next_word")),
    )
    texts = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("bigint").alias("n_words"), matches.alias("matches")
    )
    texts = written(texts, "licenses")

    found = texts.select("row", F.inline("matches")).withColumn("hash", F.xxhash64("word", "next_word"))
    # The notices are a fixed list in this module or the caller's code.
    votes = found.join(F.broadcast(pairs), ["hash", "word", "next_word"])
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    spans = votes.groupBy("row", "template", "label", "base", "length", diagonal).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("end")
    )
    # A span goes on while the next diagonal is near and begins where the last one ended.
    same = "row, template ORDER BY start, diagonal"
    spans = spans.withColumn(
        "new",
        F.expr(
            f"CASE WHEN base OR abs(diagonal - lag(diagonal) OVER (PARTITION BY {same})) > {MAX_SHIFT} "
            f"OR start - lag(end) OVER (PARTITION BY {same}) NOT BETWEEN 1 AND {MAX_SHIFT + 2} THEN 1 ELSE 0 END"
        ),
    ).withColumn("span", F.expr(f"sum(new) OVER (PARTITION BY {same})"))
    spans = spans.groupBy("row", "template", "label", "base", "length", "span").agg(
        F.flatten(F.collect_set("places")).alias("places"), F.min("diagonal").cast("bigint").alias("start")
    )
    # A pair covers two words of the notice; each word counts once, however often the text repeats it.
    covered = F.size(F.array_union("places", F.transform("places", lambda place: place + 1)))
    share = covered / F.col("length")
    spans = spans.withColumn("share", share).filter(F.when(F.col("base"), F.col("share") == 1).otherwise(F.col("share") >= MIN_SHARE))
    # Notices may differ in one deciding word; of those that begin together only the closest counts.
    together = Window.partitionBy("row", "base").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    spans = spans.withColumn("closest", F.max("share").over(together)).filter(F.col("base") | (F.col("share") == F.col("closest")))

    def joined(column):
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    base = F.col("base")
    results = spans.groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    return (
        texts.select("row", "doc_id", "n_words")
        .join(results, "row", "left")
        .drop("row")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
