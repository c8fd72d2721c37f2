"""Reliable checkpoints: results kept on storage that every executor can read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, set on the context if it has none yet.

    It is the folder ``spark.checkpoint.dir`` names.  A local session that names
    none gets a temporary folder; a cluster session must name shared storage.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="joinlens-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the checkpoint folder as Parquet and read back, for loops that join.

    Spark plans with the size of the files.  A checkpoint keeps the size that was estimated for its
    query, and a join's estimate is the product of its sides': from round to round such numbers
    grow to millions of digits, and planning takes minutes.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
