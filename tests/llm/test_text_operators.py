"""Text operators against brute force on small rows made up for the test."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import (
    decontamination,
    language_id,
    license_scan,
    packing,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    toxicity,
    url_filter,
    wavelet_store,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Random prose with copies, a shared passage, odd texts, a repeated row and a NULL id."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    shared = prose(60)
    texts = [prose(n) for n in (5, 40, 90, 300, 700, 2500)]
    texts += [f"{prose(20)}\n{shared} {prose(30)}", f"{shared}\t{prose(9)}", texts[2], texts[3] + " End", texts[3].replace(" ", "  ")]
    texts += [None, "", " \n ", "x", "All rights reserved. CC-BY cc by", "日本語 ß İ", "same " * 80]
    rows = list(enumerate(texts))
    return [*rows, rows[1], (None, texts[4]), (None, None)]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    return frame.selectExpr("doc_id", "text", "'en' AS lang", "1 AS c0", "2 AS digest")  # names operators use themselves


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("limit", [10_000, 2])
def test_repeated_passages(docs, nothing, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "GROUP_LIMIT", limit)
    split = [(doc_id, WORDS.findall(text or "")) for doc_id, text in ROWS]
    width = substring_dedup.WINDOW
    seen = Counter(tuple(w[i : i + width]) for _, w in split for i in range(len(w) - width + 1))
    expected = []
    for doc_id, words in split:
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        expected.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    result = substring_dedup.remove_repeated_passages(docs)
    assert _sorted(result.select("doc_id", "kept_text", "n_words", "n_removed").collect()) == _sorted(expected)
    assert result.columns[:5] == docs.columns
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_near_duplicate_groups(docs, nothing):
    prints = []
    for doc_id, text in ROWS:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = defaultdict(lambda: None)
    for (doc_id, _), g in zip(ROWS, group):
        if doc_id is not None:
            smallest[g] = doc_id if smallest[g] is None else min(doc_id, smallest[g])
    expected = [(doc_id, p, smallest[g]) for (doc_id, _), p, g in zip(ROWS, prints, group)]
    found = [(r[0], r[1] % (1 << 64), r[2]) for r in simhash_dedup.group_near_duplicates(docs).collect()]
    assert _sorted(found) == _sorted(expected)
    assert simhash_dedup.group_near_duplicates(nothing).count() == 0


def test_contained_items(spark, docs, nothing):
    long_text = ROWS[5][1].split()
    items = [(1, " ".join(long_text[900:930]).upper().replace("É", "é")), (2, "no such words in any text at all"), (3, None), (4, "x"), (5, " ".join(long_text[7:13]))]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    pairs = {(r[0], r[1]) for r in decontamination.find_contained_items(docs, items).collect()}
    assert pairs == {(5, 1), (5, 5)}
    assert {(r[0], r[1]) for r in decontamination.find_contained_items(docs, items, block_bytes=60).collect()} == pairs
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 1
    assert decontamination.find_contained_items(nothing, items).count() == 0
    assert decontamination.remove_contaminated(docs, items.filter("false")).count() == len(ROWS)


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    for size in (0, 1, 511, 512, 3000):
        part = ids[:size]
        matrix = wavelet_store.WaveletMatrix.from_bytes(wavelet_store.WaveletMatrix.build(part).to_bytes())
        assert (matrix.decode() == part).all()
        assert all(matrix.access(i) == part[i] for i in range(0, size, 41))
        for token in (0, 7, 299, 70_000):
            places = np.flatnonzero(part == token).tolist()
            assert matrix.count(token) == len(places) and [matrix.find(token, k) for k in range(len(places))] == places


def test_lookups_in_a_written_token_store(spark, docs, nothing, tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet_store, "SHARD_TOKENS", 700)  # places meet shards in several ranges
    tokenizer, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "store")
    wavelet_store.write_token_store(docs, path, tokenizer, end_id=1, shard_tokens=500)
    assert spark.read.parquet(path).count() > 3
    ids = np.frombuffer(b"".join(r["ids"] for r in wavelet_store.read_token_store(spark, path).orderBy("start").collect()), "<u4").tolist()
    wanted = [*range(0, len(ids), 37), len(ids) - 1, len(ids), -1, 0, None]
    found = wavelet_store.tokens_at(spark, path, spark.createDataFrame([(i,) for i in wanted], "place bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, ids[i]) for i in sorted({i for i in wanted if i is not None and 0 <= i < len(ids)})]
    often = Counter(ids).most_common(1)[0][0]
    counts = {r["token"]: r["n"] for r in wavelet_store.count_tokens(spark, path, [1, often, ids[5], 48_999, 1]).collect()}
    assert counts == {token: ids.count(token) for token in (1, often, ids[5], 48_999)}
    for token in (1, often, 48_999):
        places = sorted(r["place"] for r in wavelet_store.find_token(spark, path, token).collect())
        assert places == [i for i, other in enumerate(ids) if other == token]

    empty = str(tmp_path / "empty")
    wavelet_store.write_token_store(nothing, empty, tokenizer, end_id=1)
    assert wavelet_store.find_token(spark, empty, 1).count() == 0
    assert [tuple(r) for r in wavelet_store.count_tokens(spark, empty, [1]).collect()] == [(1, 0)]


def test_token_store_and_packing(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "word_bpe_49k.json")
    wavelet_store.write_token_store(docs, str(tmp_path / "store"), path, end_id=1, shard_tokens=500)
    found = wavelet_store.read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    encode, start = Tokenizer.from_file(path).encode, 0
    texts = defaultdict(list)
    for doc_id, text in ROWS:
        texts[doc_id].append(np.array([*encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes())
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in ROWS), key=lambda i: -1 if i is None else i)
    for row in found:
        assert row["start"] == start and bytes(row["ids"]) in texts[row["doc_id"]] and 4 * row["n_tokens"] == len(row["ids"])
        start += row["n_tokens"]

    path = os.path.join(folder, "byte_bpe_50k.json")
    encode, sequences = Tokenizer.from_file(path).encode, defaultdict(list)
    texts = defaultdict(list)
    for doc_id, text in ROWS:
        texts[doc_id].append(np.array([*encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"))
    pieces = packing.pack_documents(docs, path, end_id=2, capacity=256).collect()
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["ids_crc32"] in [zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for ids in texts[p["doc_id"]]]
        assert p["piece"] == 0 or p["length"] == 256
    assert sum(p["length"] for p in pieces) == sum(len(ids) for same in texts.values() for ids in same)
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256


@pytest.mark.parametrize("histogram", [{}, {1: 5}, {1024: 3}, {600: 10, 424: 10, 30: 4}, dict.fromkeys(range(1, 1025), 3)])
def test_packing_plan_places_every_piece(histogram):
    plan = packing.plan_packing(histogram, 1024, groups=32)
    used = Counter()
    for length, _, count, _, _ in plan.tolist():
        used[length] += count
    sequences = max((first + count for _, _, count, first, _ in plan.tolist()), default=0)
    assert used == Counter(histogram)
    assert sequences <= 1.02 * sum(k * v for k, v in histogram.items()) / 1024 + 2


def test_licenses(docs, nothing):
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    row = found[15]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (7, 3, 0, 5)
    assert row["base_labels"] == "cc-by,reserved" and row["score"] == 1.0
    assert found[11]["n_words"] == 0 and found[11]["labels"] == "" and found[11]["first_word"] is None
    assert license_scan.scan_licenses(docs).count() == len(ROWS) and license_scan.scan_licenses(nothing).count() == 0


def test_license_notices_count_each_word_once(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    texts = {
        "CC BY, CC BY, CC BY, CC BY, CC BY, CC BY": "cc-by",
        "under the under the under the under the": "",
        "released today under the MIT license": "mit",
        f"{mit} of this. {mit}": "mit",
        mit.replace("granted", "given"): "mit",
        "Licensed under CC-BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Permission is hereby denied to any person": "",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == dict(enumerate(texts.values()))


def test_quality_counts(docs, nothing):
    expected = []
    for doc_id, text in ROWS:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)))
    result = quality_rules.judge_quality(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert _sorted(result.select(columns).collect()) == _sorted(expected)
    assert result.filter("kept AND base_failed").count() == 0 and quality_rules.judge_quality(nothing).count() == 0


ENGLISH, GERMAN = "the of and to in is that for", "der die und das von ein ist eine"
# Two languages made up for the test.
MADE_UP = "ku bela om sirt nal evu tak io", "prin zo hev mal ist quo ard we"


def _texts_by_language(spark, first=ENGLISH, second=GERMAN):
    """Prose made up for the test; ids from 900 are not what their label says."""
    draw = random.Random(6)
    common = {"en": first, "de": second, "none": "lor mip"}

    def prose(lang):
        rare = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(160)]
        return " ".join(draw.sample(rare + draw.choices(common[lang].split(), k=40), 200))

    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en"] * 40 + ["de"] * 20)]
    rows += [(900, prose("de"), "en"), (901, prose("en"), "de"), (902, prose("none"), "en"), (903, prose("none"), "de")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.mark.parametrize("words", [(ENGLISH, GERMAN), MADE_UP])
def test_quality_rejects_other_languages_and_texts_without_common_words(spark, words):
    result = quality_rules.judge_quality(_texts_by_language(spark, *words))
    assert {r["doc_id"] for r in result.filter("NOT kept").collect()} == {900, 901, 902, 903}


@pytest.mark.parametrize("hot_rows", [30, 1000])
def test_quality_compares_every_language(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(quality_rules, "NAMED_LANGUAGES", 1)
    monkeypatch.setattr(quality_rules, "HOT_ROWS", hot_rows, raising=False)
    result = quality_rules.judge_quality(_texts_by_language(spark))
    assert result.count() == 64 and result.filter("common_words_distance = 0").count() == 0
    assert {r["doc_id"] for r in result.filter("NOT kept").collect()} == {900, 901, 902, 903}


def test_common_words_are_those_that_a_language_uses_most(spark):
    odd = spark.createDataFrame([(1, None, "empty"), (2, "A a b " + "x" * 40, None)], "doc_id bigint, text string, lang string")
    docs = _texts_by_language(spark).filter("doc_id < 900").unionByName(odd)
    found = {r["usual_lang"]: r["usual_words"] for r in quality_rules.find_common_words(docs).collect()}
    assert found == {"en": sorted(ENGLISH.split()), "de": sorted(GERMAN.split()), "": ["a", "b"]}


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://WWW.Example.com/en/a://b?c", "x://com", "x://evilexample.com/en/", "a://net/fr/", "a://b.net/esx", "a://b.net?/es/", "a://b.example.com/en/q#z"]
    pages = spark.createDataFrame(list(enumerate([*urls, urls[3]])), "page_id bigint, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    none = (None, "allow")
    www = ("www.example.com/en/", "allow")
    assert [found[i] for i in range(11)] == [none, none, none, www, none, ("com/", "allow"), ("net/fr/", "block"), none, none, ("example.com/en/", "block"), www]


def test_languages_of_unseen_texts(spark, docs, nothing):
    draw = random.Random(4)
    letters = {"aa": "abcde", "bb": "cdefg"}
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30)), lang) for i in range(200) for lang in letters]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.learn_languages(frame.filter("doc_id < 100"))
    found = language_id.identify_languages(frame.filter("doc_id >= 100").drop("lang"), *model)
    assert found.join(frame.select("text", "lang", "doc_id"), "doc_id").filter("lang = lang_pred").count() >= 195
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, *model).collect()}
    assert odd[11] == odd[12] == "und"
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, *language_id.learn_languages(nothing)).collect()} == {"und"}


def test_rare_languages_are_learned_from_many_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 100)
    draw = random.Random(7)

    def prose(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))

    rows = [(i, prose("abcde"), "common") for i in range(3000)] + [(3000, prose("fghij"), "rare")]
    rows += [(i, "klmno " * 20, "copies") for i in range(4000, 5000)]
    langs, matrix = language_id.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    unseen = spark.createDataFrame([(1, prose("abcde")), (2, prose("fghij")), (3, "klmno mnokl")], "doc_id bigint, text string")
    found = language_id.identify_languages(unseen, langs, matrix).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "common", 2: "rare", 3: "copies"}


def test_toxicity_of_unseen_texts(spark, docs, nothing):
    draw = random.Random(5)
    bad = [f"curse{i}" for i in range(8)]  # made up for the test
    rows = []
    for i in range(1200):
        words = [f"w{draw.randint(0, 400)}" for _ in range(60)]
        toxic = int(i % 8 == 0)
        rows.append((i, " ".join(words + toxic * draw.choices(bad, k=4)), toxic))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    known = frame.filter("doc_id < 800")
    model = toxicity.learn_toxicity(known, known)
    scored = toxicity.score_toxicity(frame.filter("doc_id >= 800"), *model).join(frame, "doc_id")
    assert scored.filter("(score >= 0.3) = (toxic = 1)").count() >= 390
    assert toxicity.score_toxicity(docs, *model).filter("score < 0.3").count() == len(ROWS)
    assert toxicity.remove_toxic(docs, *model, 0.3).columns == docs.columns
    weights, bias = toxicity.learn_toxicity(frame.filter("false"), nothing)
    assert toxicity.score_toxicity(docs, weights, bias).filter("score < 0.3").count() == len(ROWS)


def test_toxicity_learns_from_copies_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "UNLABELLED_ROWS", 300)
    samples = []

    def keep(toxic, unlabelled, prior, threshold):
        samples.extend(text.tobytes() for text in unlabelled)
        return np.zeros(0, np.int64), np.zeros(0), 0.0

    monkeypatch.setattr(toxicity, "fit_weights", keep)
    rows = [(i, "the same text" if i % 3 == 0 else f"text number {i}", 0) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    toxicity.learn_toxicity(frame, frame)
    copies = Counter(samples).most_common(1)[0][1]
    assert 240 <= len(samples) <= 360 and 70 <= copies <= 130, (len(samples), copies)


def test_toxicity_finds_stems_behind_many_endings(spark):
    draw = random.Random(8)

    def ending():
        return "".join(draw.choices("abcdefgh", k=5))

    rows = []
    for i in range(1500):
        words = [f"w{draw.randint(0, 400)}" for _ in range(150)]
        toxic = int(i % 8 == 0)
        # "grimbl" is an insult made up for the test; clean texts hold it in passing.
        words += ["grimbl" + ending() for _ in range(5 if toxic else draw.random() < 0.1)]
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    known = frame.filter("doc_id < 1000")
    found = toxicity.score_toxicity(frame.filter("doc_id >= 1000"), *toxicity.learn_toxicity(known, known)).join(frame, "doc_id")
    assert found.filter("(score >= 0.3) = (toxic = 1)").count() >= 490
