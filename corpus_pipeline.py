"""Prepare documents for training: five stages, each written as Parquet and read again by the next.

Run with ``run(spark, folder)`` on a folder that holds the tables ``documents``, ``labels`` and
``benchmark``.

Texts without words go in the first stage.  A row without an id goes by a number made from its text.  Rows that share an id
and differ stand or fall together where copies and benchmark items are looked for, and of equal rows one stays.  Without usable labels nothing
counts as toxic and all rates are 1; without benchmark items nothing is contaminated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpoint_dir
from joinlens.llm.decontamination import contamination
from joinlens.llm.mixing import LANGUAGE_WEIGHTS, labelled_languages, mix
from joinlens.llm.near_duplicates import near_duplicates
from joinlens.llm.quality import judge, language_references
from joinlens.llm.toxicity import learn_toxicity, score_toxicity


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with each whole row as its ``doc_id``: an operator that judges rows one by one then hands them on, and none has to be looked up."""
    return docs.select(F.struct("*").alias("doc_id"), *columns)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key``: the ``doc_id``, or a negative number made from the text if there is none."""
    return docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))))


def kept(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is a ``doc_id`` of ``keys``."""
    return keyed(docs).join(keys.select(F.col("doc_id").alias("key")), "key", "left_semi")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject; short ones are judged too."""
    return judge(carried(docs, "text", "lang"), language_references(docs), min_words=1).where("kept").select("doc_id.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    weights = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(carried(docs, "text"), weights).where("score < 0.5").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates(keyed(docs).select(F.col("key").alias("doc_id"), "text"))
    first = kept(docs, groups.where("doc_id = component_id")).withColumn("of_text", F.xxhash64("text"))
    return first.dropDuplicates(["key", "of_text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat benchmark items in a twentieth of their words or more."""
    found = contamination(keyed(docs).select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return kept(docs, found.where("NOT contaminated")).select(docs.columns)


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often each document is to be read for the languages to have their target shares."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mix(docs, labelled_languages(docs, labels), LANGUAGE_WEIGHTS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", weigh_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
