"""Classifiers over hashed character trigrams, fitted in numpy on a bounded sample and applied to whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
# Texts are taken in pieces of this many characters, so that memory doesn't grow with a text.
PIECE = 1 << 18
SCALE = 100.0
# Texts of all classes together that are learned from at most.
MOST_TEXTS = 4000


def trigrams(text: str) -> np.ndarray:
    """The bucket of each character trigram of ``text``."""
    code = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    mixed = code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77) ^ code[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13)


def pieces(text: str) -> Iterator[str]:
    """``text`` in lower case between blanks, cut so that each trigram is in one piece."""
    text = f"  {text.lower()} "
    for at in range(0, len(text) - 2, PIECE):
        yield text[at : at + PIECE + 2]


def frequencies(text: str) -> np.ndarray:
    """The share of each bucket among the trigrams of ``text``."""
    counts = sum((np.bincount(trigrams(p), minlength=BUCKETS) for p in pieces(text)), np.zeros(BUCKETS))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def mean_weights(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each text the mean of ``weights`` over its trigrams: the same as ``frequencies(text) @ weights``."""
    out = np.zeros((len(texts), weights.shape[1]), np.float32)
    for i, text in enumerate(texts):
        n = 0
        for piece in pieces(text):
            grams = trigrams(piece)
            if len(grams) < BUCKETS // 2:
                out[i] += weights[grams].sum(0)
            else:
                out[i] += np.bincount(grams, minlength=BUCKETS).astype(np.float32) @ weights
            n += len(grams)
        out[i] /= max(n, 1)
    return out


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by the hash of ``doc_id``; fewer if all would be over ``MOST_TEXTS``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    per_class = min(per_class, MOST_TEXTS / max(len(counts), 1))
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_class / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def labelled_frequencies(sample: DataFrame, text: str, label: Column) -> tuple[np.ndarray, list]:
    """Feature rows and labels of a bounded sample."""

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [frequencies(t.as_py() or "").astype(np.float16).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "features"])

    chosen = sample.select(F.col(text).alias("text"), label.cast("string").alias("label"))
    rows = chosen.mapInArrow(featured, "label string, features binary").toArrow().to_pylist()
    features = np.array([np.frombuffer(r["features"], np.float16) for r in rows], np.float32).reshape(-1, BUCKETS)
    return features, [r["label"] for r in rows]


def fit(features: np.ndarray, targets: np.ndarray, softmax: bool = False, steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights of logistic regressions (or one softmax regression) for the columns of ``targets``, by Adam."""
    x = features * SCALE
    w, m, v = (np.zeros((BUCKETS, targets.shape[1]), np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        grad = x.T @ ((probabilities(x @ w, softmax) - targets) / max(len(x), 1)) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    return w * np.float32(SCALE)


def probabilities(z: np.ndarray, softmax: bool) -> np.ndarray:
    if not softmax:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)
