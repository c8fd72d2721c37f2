"""Bounded samples of labelled texts to learn from, and the scale that turns scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_order(key: str) -> Column:
    """A fixed random order of the rows by their ``key``."""
    return F.xxhash64(F.lit("sample"), key)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: dict[int, int]) -> DataFrame:
    """``(doc_id, text, label)`` of about ``per_label[x]`` documents of each label ``x``, chosen by the hash of ``doc_id``.

    A document with contradicting labels has none.  A null text counts as empty.
    """
    known = labels.where(F.col(label).isin(*per_label) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
    known = known.where("label = other").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, min(1.0, per_label[value] / n)).otherwise(share)
    chosen = known.where(F.pmod(sample_order("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def within(rows: DataFrame, size: str, limit: int) -> DataFrame:
    """As many rows of each ``label``, in their random order, as have a sum of ``size`` up to ``limit``.  Rows are taken whole or not at all."""
    before = Window.partitionBy("label").orderBy(sample_order("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.where(F.col(size) <= limit).withColumn("reached", F.sum(size).over(before)).where(F.col("reached") <= limit).drop("reached")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def calibrated(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Slope and offset that turn scores into the probability of label 1, by Newton's method."""
    x, beta = np.stack([scores, np.ones_like(scores)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ beta)
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (wanted - p) - 1e-2 * (beta - [1, 0]))
    return np.array([max(beta[0], 1e-3), beta[1]])
