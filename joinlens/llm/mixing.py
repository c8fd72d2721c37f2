"""Mix documents so that the tokens of each domain meet target weights.

A document belongs to every domain to some degree: a classifier learned from a
labelled table gives the probabilities.  Rates, the number of times each document
is to be read, are fitted by projected-gradient least squares: the expected
tokens of each domain under the rates are compared with the targets, every rate
moves against the difference, and negative rates become zero.

A rate depends only on the document's probabilities and on the few numbers of
each earlier step, so a step is one sum over token counts and probabilities, and no rate is
stored.  Texts are read twice instead of being stored with their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.llm.ngrams import BUCKETS, fit, labelled_frequencies, mean_weights, probabilities, sample_by_class

TRAINING_TEXTS = 400
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def domain_posteriors(docs: DataFrame, labelled: DataFrame, per_domain: int = TRAINING_TEXTS) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``n_tokens`` (white-space separated) and ``posterior``, and the domains' names in its order.

    The classifier is learned from about ``per_domain`` rows ``(doc_id, text, domain)`` of each domain.  Without any, there are no domains.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("domain").isNotNull())
    features, labels = labelled_frequencies(sample_by_class(known, "domain", per_domain), "text", F.col("domain"))
    names = sorted(set(labels))
    wanted = np.array([[x == n for n in names] for x in labels], np.float32)
    weights = fit(features, wanted, softmax=True) if names else np.zeros((BUCKETS, 0), np.float32)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = mean_weights([t.as_py() or "" for t in batch["text"]], weights)
            found = probabilities(found, softmax=True) if names else found
            lists = pa.array(found.astype(float).tolist(), pa.list_(pa.float64()))
            tokens = pa.array([len((t.as_py() or "").split()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, lists], [*batch.schema.names, "n_tokens", "posterior"])

    kept = docs.drop("n_tokens", "posterior")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scored, f"{fields}, n_tokens long, posterior array<double>"), names


def rates(posterior: Column, moves: list[np.ndarray]) -> Column:
    """The rate after ``moves``, from a rate of 1; each move is a number per domain."""
    rate = F.lit(1.0)
    for move in moves:
        change = sum((posterior[k] * float(x) for k, x in enumerate(move)), F.lit(0.0))
        rate = F.greatest(rate + change, F.lit(0.0))
    return rate


def fit_rates(docs: DataFrame, targets: np.ndarray, tolerance: float = 1e-3, patience: int = 4) -> tuple[list[np.ndarray], float]:
    """The moves that bring the domains' expected tokens to ``targets``, shares of all tokens, and the largest difference left.

    ``docs`` has ``n_tokens`` and ``posterior``.  The gradient is scaled by the overlap of the domains among the documents still
    read, so few steps are needed; a step that goes too far is halved.  Fitting goes on until no domain is further than ``tolerance`` of all
    tokens from its target, or until ``patience`` tries in a row bring the domains no nearer by a tenth of that: a target that no document
    can serve stays unmet.
    """
    k, p, n = len(targets), F.col("posterior"), F.col("n_tokens")

    def tokens(moves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray] | None:
        """What each domain is short of, and the overlap of the domains."""
        now = docs.select(n, p, rates(p, moves).alias("rate"))
        read = F.when(F.col("rate") > 0, n)
        sums = now.agg(F.sum(n), *(F.sum(F.col("rate") * n * p[i]) for i in range(k)), *(F.sum(read * p[i] * p[j]) for i in range(k) for j in range(k))).first()
        numbers = np.array([x or 0 for x in sums[1:]], float) / (sums[0] or 1)
        return (targets - numbers[:k], numbers[k:].reshape(k, k)) if sums[0] else None

    moves: list[np.ndarray] = []
    found = tokens(moves)
    if found is None:
        return [], 0.0
    short, overlap = found
    move, tries = np.linalg.pinv(overlap, rcond=1e-6) @ short, 0
    while np.abs(short).max() >= tolerance and tries < patience:
        after, overlap = tokens([*moves, move])
        tries = tries + 1 if np.linalg.norm(after) > np.linalg.norm(short) - tolerance / 10 else 0
        if np.linalg.norm(after) < np.linalg.norm(short):
            moves.append(move)
            short, move = after, np.linalg.pinv(overlap, rcond=1e-6) @ after
        else:
            move = move / 2
    return moves, float(np.abs(short).max())


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domain`` (the likeliest), ``rate``, how often to read each document on average, and ``unmet``.

    Expected tokens per domain meet ``weights`` (shares; domains not named get none unless no
    named one exists) and their sum stays that of ``docs``.  ``unmet`` has the largest difference of a domain from its share that no rates
    could close, the same for all rows.  No row is dropped: a rate of 0 leaves a document out.  Null and empty texts have
    no tokens and get a rate like any other.  If no row of ``labelled`` has text and domain, rates are 1, ``domain`` and ``unmet`` null.
    Columns of ``docs`` with the new ones' names, or named ``posterior``, are replaced.
    """
    scored, names = domain_posteriors(docs.drop("domain", "rate", "unmet"), labelled)
    if not names:
        nothing = [F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"), F.lit(None).cast("double").alias("unmet")]
        return scored.drop("posterior").select("*", *nothing)
    wanted = np.array([weights.get(n, 0.0) for n in names])
    wanted = wanted / wanted.sum() if wanted.sum() else np.full(len(names), 1 / len(names))
    moves, left = fit_rates(checkpointed(scored.select("n_tokens", "posterior")), wanted)
    likeliest = F.get(F.array(*map(F.lit, names)), (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int"))
    return scored.select("*", likeliest.alias("domain"), rates(F.col("posterior"), moves).alias("rate"), F.lit(left).alias("unmet")).drop("posterior")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviewed documents of good quality, with their language as domain."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def document_rates(spark: SparkSession, source: str) -> DataFrame:
    """How often to read each document so that languages have the shares of ``LANGUAGE_WEIGHTS``."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    return mix(docs, labelled_languages(docs, labels), LANGUAGE_WEIGHTS).select("doc_id", "n_tokens", "domain", "rate", "unmet")
