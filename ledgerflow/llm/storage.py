"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import new_work_dir


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then survive lost executors without repeating the work before
    it.  The folder stays until the checkpoint folder is cleaned.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
