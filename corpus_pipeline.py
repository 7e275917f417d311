"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept and is written before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, queries, simhash_dedup, substring_dedup, toxicity
from ledgerflow.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.remove_toxic(docs, *queries.toxicity_model(spark, docs, folder), queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the passages that repeat; those of nothing else go."""
    cut = substring_dedup.cut_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return cut
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's pieces with their token ids and their places in the training sequences."""
    return queries.pack_for_training(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
