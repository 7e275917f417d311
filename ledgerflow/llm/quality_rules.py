"""Judge documents by how far their make-up is from that of their language.

Two histograms describe a text: its kinds of characters and its most common
words.  Each is compared with the mean histogram of all documents of the same
language by the Jensen-Shannon distance.  Short texts have no steady histogram
and are judged by the plain counts alone.  The common words of a language are
learned from all of its documents.

Most words of any text are not common ones.  They count little in the histogram
of words, or all texts would look alike; they count at all so that a text with
no common words is far from a language that uses them, and the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written
from ledgerflow.operators.joins import lookup

#: A word is common if it is among the most frequent words of a language and makes
#: up at least this share of them.  Longer words than ``MAX_COMMON_CHARS`` are never
#: common, which bounds what is broadcast.
MOST_COMMON = 32
MIN_COMMON_SHARE = 0.005
MAX_COMMON_CHARS = 32
#: Words counted at a time for each language; shares are wrong by at most 4 in so many.
TRACKED_WORDS = 10_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.25
#: Limit for the common words of a long text; chance adds up to about
#: ``WORD_CHANCE`` over the root of the number of words.
MAX_WORD_DISTANCE = 0.4
WORD_CHANCE = 1.5
#: So many other words weigh as much as one common word.
OTHER_WORDS = 32
#: References of up to so many languages are broadcast, and of any number those
#: of languages with at least ``HOT_ROWS`` documents.
NAMED_LANGUAGES = 1000
HOT_ROWS = 100_000
PLACE_BITS = 31
PLACES = 1 << PLACE_BITS


def jensen_shannon(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def part(p, m):
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(left, right, lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def find_common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The common words of each language, lower-cased: ``usual_lang`` and ``usual_words``, in alphabetical order.

    Documents without a language count as one language, named by an empty text.
    """
    words = F.split(F.lower(F.col(text_col)), WHITE_SPACE)
    short = F.filter(words, lambda word: F.length(word).between(1, MAX_COMMON_CHARS))
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("usual_lang"), F.explode(short).alias("word"))
    most = F.expr(f"approx_top_k(word, {MOST_COMMON}, {TRACKED_WORDS})")
    counted = rows.groupBy("usual_lang").agg(most.alias("most"), F.count("word").alias("n"))
    common = F.filter("most", lambda word: word["count"] >= MIN_COMMON_SHARE * F.col("n"))
    return counted.select("usual_lang", F.sort_array(F.transform(common, lambda word: word["item"])).alias("usual_words"))


def measure_texts(docs: DataFrame, common_words: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of each text, in one pass.

    ``common_words`` is what ``find_common_words`` returns.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = _of_language(rows, common_words)
    text = F.col("text")
    rows = rows.select(
        "doc_id",
        "lang",
        "text",
        F.coalesce("usual_words", F.array().cast("array<string>")).alias("usual_words"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn(
        "hashes", F.transform(windows, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    )
    # Part of each hash and the window's place in one number sort fast, and leave
    # few windows to compare by their whole hash; most texts repeat none at all.
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    packed = F.transform("hashes", lambda h, i: h.bitwiseAND(F.lit(-PLACES)).bitwiseOR(i.cast("bigint")))
    rows = rows.withColumn("packed", F.sort_array(F.when(some, packed).otherwise(F.array().cast("array<bigint>"))))

    def same(x, y):
        return F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)

    likely = F.filter("packed", lambda x, k: same(x, F.get("packed", k - 1)) | same(x, F.get("packed", k + 1)))
    place = F.transform(likely, lambda x: x.bitwiseAND(F.lit(PLACES - 1)).cast("int"))
    hashed = F.transform(place, lambda i: F.struct(F.get("hashes", i).alias("hash"), i.alias("at")))
    rows = rows.withColumn("windows", F.sort_array(hashed))
    repeated = F.filter(
        "windows",
        lambda w, k: (w["hash"] == F.get("windows", k - 1)["hash"]) | (w["hash"] == F.get("windows", k + 1)["hash"]),
    )
    places = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    # Each repeated window adds those of its three words that the one before it lacks.
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda a, at: F.struct((a["words"] + F.least(F.lit(3), at - a["last"])).alias("words"), at.alias("last")),
    )["words"]
    word_chars = F.length(F.array_join("words", ""))
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        word_chars.cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("upper"),
        F.regexp_count("text", F.lit("[0-9]")).alias("digits"),
        F.regexp_count("text", F.lit(r"[!?.,;:()\[\]/\\=+_~^@-]")).alias("marks"),
        "usual_words",
        F.array_remove(F.transform("words", lambda w: F.array_position("usual_words", F.lower(w))), 0).alias("common"),
    )
    letters = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    characters = [F.greatest(letters, F.lit(0)), F.col("upper"), F.col("digits"), F.col("marks"), F.col("n_symbols")]

    def histogram(places):
        total = F.greatest(F.col("n_words") + (OTHER_WORDS - 1) * F.size(places), F.lit(1))
        others = F.array((F.col("n_words") - F.size(places)) / total)
        found = F.transform("usual_words", lambda _, i: F.size(places) - F.size(F.array_remove(places, i.cast("bigint") + 1)))
        return F.concat(others, F.transform(found, lambda count: OTHER_WORDS * count / total))

    counts = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(
        *counts,
        F.array(*[c / F.greatest("word_chars", F.lit(1)) for c in characters]).alias("characters"),
        # Within the lambda the places are a value; outside, each count would find them again.
        F.get(F.transform(F.array("common"), histogram), F.lit(0)).alias("common_words"),
    )


def _of_language(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join what is known of each language, one row for each, to the rows in it."""
    languages = facts.count()
    known = languages if languages <= NAMED_LANGUAGES else None
    return lookup(rows, facts, "lang", "usual_lang", dim_rows=known, hot_rows=HOT_ROWS)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and a verdict for each document.

    Returns the counts of ``measure_texts``, ``base_failed`` (too short, or over
    half of it repeated), the two distances and ``kept``.  NULL texts have no
    words and fail.  Documents without a language share one reference.  A language
    without common words, such as one written without spaces, is judged by its
    characters.
    """
    common_words = written(find_common_words(docs, text_col, lang_col), "words")
    rows = written(measure_texts(docs, common_words, id_col, text_col, lang_col), "quality")
    long_enough = rows.filter(F.col("n_words") >= MIN_WORDS)
    means = []
    for column, size in (("characters", 5), ("common_words", MOST_COMMON + 1)):
        # Languages with fewer common words have no mean in the last places.
        mean = F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)])
        means.append(F.filter(mean, lambda share: share.isNotNull()).alias(f"usual_{column}"))
    usual = written(long_enough.groupBy(F.col("lang").alias("usual_lang")).agg(*means), "languages")
    compared = _of_language(rows, usual)
    distances = {
        f"{name}_distance": F.coalesce(jensen_shannon(F.col(name), F.col(f"usual_{name}")), F.lit(0.0))
        for name in ("characters", "common_words")
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    word_limit = MAX_WORD_DISTANCE + WORD_CHANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("characters_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("common_words_distance") <= word_limit)
    return (
        compared.withColumns(distances)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & near)
        .drop("lang", "usual_lang", "characters", "common_words", "usual_characters", "usual_common_words")
    )
