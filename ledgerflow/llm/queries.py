"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
    vector_dedup,
    wavelet_store,
)
from ledgerflow.llm.token_ids import default_folder
from ledgerflow.session import new_work_dir

SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return decontamination.find_contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and report each one's place and checksum there."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(default_folder(), "word_bpe_49k.json")
    wavelet_store.write_token_store(_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return wavelet_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes among training sequences of 1,024 tokens."""
    return pack_for_training(_table(spark, folder, "documents"))


def pack_for_training(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    tokenizer = os.path.join(default_folder(), "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, capacity=SEQUENCE_TOKENS, with_ids=with_ids)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's usual text and a verdict for each document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    result = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash_dedup.group_near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages the address rules allow."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.filter(_fold(5) != 0))
    found = language_id.identify_languages(docs, *model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str):
    """Learn from all labels but those of the held-out quarter."""
    learned = _fold(4) != 2
    return toxicity.learn_toxicity(_table(spark, folder, "labels").filter(learned), docs.filter(learned), threshold=TOXIC_SCORE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    found = toxicity.score_toxicity(docs, *toxicity_model(spark, docs, folder))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", predicted)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of each embedding."""
    groups = vector_dedup.group_near_vectors(_table(spark, folder, "embeddings"))
    return groups.withColumnRenamed("id", "vec_id")
