"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One binary classifier over character
trigrams predicts each bit; a text's language is the one whose codeword has the
smallest loss against the predictions, each bit weighted by how well it was
learned.  A text whose two nearest codewords are about as near is flagged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.llm.ngrams import fit, labelled_frequencies, mean_weights, probabilities, sample_by_class

UNKNOWN = "und"
TRAINING_TEXTS = 400
AMBIGUOUS_BELOW = 0.6


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1.  Up to six classes use every split into two groups, more a random code of wide distance."""
    if n <= 6:
        splits = np.arange(1 if n > 1 else 0, max(2 ** (n - 1), 1))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
        return np.where(bits, 1, -1)
    rng = np.random.default_rng(0)
    drawn = [np.where(rng.random((n, 15 + 5 * int(np.log2(n)))) < 0.5, -1, 1) for _ in range(200)]
    return max(drawn, key=lambda c: ((c.shape[1] - c @ c.T) // 2 + np.eye(n, dtype=int) * 999).min())


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> Callable[[list[str]], list[tuple[str, float]]]:
    """A function that gives the language and a score from 0 to 1 for each of a list of texts.

    It is learned from about ``per_language`` rows ``(doc_id, text, lang)`` of each language, whole
    texts.  Rows without text or language are not used.  Without any, every text is ``und``.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    features, labels = labelled_frequencies(sample_by_class(known, "lang", per_language), "text", F.col("lang"))
    names = sorted(set(labels))
    if not names:
        return lambda texts: [(UNKNOWN, 0.0)] * len(texts)
    code = codewords(len(names)).astype(np.float32)
    wanted = code[[names.index(x) for x in labels]]
    weights = fit(features, (wanted > 0).astype(np.float32))
    trust = np.clip(((features @ weights > 0) == (wanted > 0)).mean(0) * 2 - 1, 0.01, 1)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        margins = mean_weights(texts, weights)
        loss = (np.logaddexp(0, -code[None] * margins[:, None, :]) * trust).sum(2)
        scores = probabilities(-loss, softmax=True)
        return [(names[k], float(s[k])) if any(map(str.isalpha, t)) else (UNKNOWN, 0.0) for t, k, s in zip(texts, scores.argmax(1), scores, strict=True)]

    return predict


def identify(docs: DataFrame, predict: Callable[[list[str]], list[tuple[str, float]]]) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for each row of ``docs`` from its whole ``text``.

    Texts that are null or have no letter are ``und`` with score 0 and count as ambiguous.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict([t.as_py() or "" for t in batch["text"]])
            langs, scores = pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], langs, scores], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, lang_pred string, score double").withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
