"""All stages of the corpus pipeline over a small folder of documents made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, n_chars int, kept_id int, n_removed string, kept_text int, c0 int, item_id int, score int"


def _documents():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(4000)]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    shared, item = prose(60), prose(12)
    near = prose(400)
    texts = [prose(80), f"{prose(30)}\n\n{shared}\n{prose(5)}\t{prose(5)}", f"{prose(40)} {shared}", None, "", near, near + " end", f"{prose(50)} {item}. {prose(9)}"]
    texts += [f"{shared} {shared}", " odd\n\n spacing ", prose(3000)]
    return [(i, t, None if t is None else len(t), 1, "x", 2, 3, 4, 5) for i, t in enumerate(texts)], item


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_give_whole_sequences(spark, tmp_path, empty):
    rows, item = _documents()
    folder = str(tmp_path)
    spark.createDataFrame([] if empty else rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (5, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    if not empty:
        before = {r[0]: r[1] for r in rows}
        assert sorted(kept) == [0, 1, 2, 3, 5, 9, 10]  # 4, 6: copies; 7: holds the item; 8: nothing but the shared passage
        head, tail = before[1].split("\n\n")[0], before[1].split("\n")[-1]
        assert kept[1] == f"{head}\n{tail}" and kept[9] == before[9] and kept[10] == before[10]

    packed = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {doc: b"".join(r["ids"] for r in sorted(packed, key=lambda r: r["piece"]) if r["doc_id"] == doc) for doc in kept}
    for doc, text in kept.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(pieces[doc], "<u4").tolist() == ids
    for sequence in {r["sequence_id"] for r in packed}:
        places = sorted((r["offset"], r["length"], len(r["ids"]) // 4) for r in packed if r["sequence_id"] == sequence)
        assert [p[0] for p in places] == [sum(p[1] for p in places[:i]) for i in range(len(places))]
        assert all(p[1] == p[2] for p in places) and sum(p[1] for p in places) <= 1024
