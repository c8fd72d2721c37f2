"""Quality of documents from their lines, labelled good or bad by a linear-chain conditional random field.

A line is described by its characters and words and by those of the lines before and after it.
The field adds how likely a good line follows a good or a bad one.  Forward and backward passes over a
text give each line's probability of being good; the mean over the text, weighted by the lines' lengths, becomes
the document's score.  Only documents have labels, so in training each line has that of its document.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.llm.samples import calibrated, labelled_sample, sigmoid, within

# Kinds of characters: blanks, letters (small, capital, without case), digits, marks of sentences, calls, symbols, others.
BLANK, SMALL, CAPITAL, CASELESS, DIGIT, MARK, CALL, SYMBOL, OTHER = range(9)
FEATURES = OTHER + 7
# Longer lines are taken in pieces of this many characters, and about as many characters as this are measured at once.
LINE_CHARS, GROUP_CHARS = 1 << 14, 1 << 19
# About how many texts of each label to learn from, and how many lines of each label at most.
TRAINING_TEXTS, TRAINING_LINES = {0: 2000, 1: 2000}, 50_000
# Texts are learned in chains of this many lines.
CHAIN = 64
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


class Field(NamedTuple):
    """Weights of the lines' features, of neighbouring labels (before, after), and slope and offset of the final score."""

    lines: np.ndarray
    pairs: np.ndarray
    scale: np.ndarray


@cache
def kinds() -> np.ndarray:
    """The kind of each character below 65536; those above count like the last."""
    groups = {"Ll": SMALL, "Lu": CAPITAL, "Lt": CAPITAL, "Mn": CASELESS, "Mc": CASELESS, "Z": BLANK, "L": CASELESS, "N": DIGIT, "P": MARK, "S": SYMBOL}
    table = np.full(1 << 16, OTHER, np.uint8)
    for code in range(1 << 16):
        group = unicodedata.category(chr(code))
        table[code] = groups.get(group, groups.get(group[0], OTHER))
    table[9:14] = BLANK
    table[[ord(c) for c in "!?"]] = CALL
    table[[ord(c) for c in "#*%&@/\\_"]] = SYMBOL
    return table


def measured(lines: list[str]) -> np.ndarray:
    """Features of each line from its own text; the last one, whether it repeats an earlier line, is left 0."""
    code = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "replace"), np.uint32)
    kind = kinds()[np.minimum(code, (1 << 16) - 1)]
    line = np.repeat(np.arange(len(lines)), np.diff(np.flatnonzero(code == 10), prepend=-1))
    counts = np.bincount(line * (OTHER + 1) + kind, minlength=len(lines) * (OTHER + 1)).reshape(len(lines), -1)
    size = counts.sum(1) - 1
    out = np.zeros((len(lines), FEATURES), np.float32)
    out[:, : OTHER + 1] = (counts - (np.arange(OTHER + 1) == BLANK)) / np.maximum(size, 1)[:, None]
    solid = kind != BLANK
    start = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    words = np.bincount(line[start], minlength=len(lines))
    if len(start):
        place = np.arange(start[0], len(code)) - np.repeat(start, np.diff(start, append=len(code)))
        spelled = np.add.reduceat(code[start[0] :] * POWERS[place & 255] * solid[start[0] :], start - start[0])
        own = line[start]
        again = np.append(False, (spelled[1:] == spelled[:-1]) & (own[1:] == own[:-1]))
        order = np.lexsort((spelled, own))
        known = np.append(False, (np.diff(spelled[order]) == 0) & (np.diff(own[order]) == 0))
        out[:, -5] = np.bincount(own, again, len(lines)) / np.maximum(words, 1)
        out[:, -4] = np.bincount(own[order], known, len(lines)) / np.maximum(words, 1)
    out[:, -6] = np.log1p(size) / 5
    out[:, -3] = np.log1p(words) / 5
    out[:, -2] = (size - words) / np.maximum(words, 1) / 10
    return out


def described(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, with those of their neighbours and a constant; the lines' lengths; and how many lines each text has.

    An empty text has one empty line.
    """
    found, group, held, repeats, lengths, sizes = [], [], 0, [], [], []
    for text in texts:
        seen: set[int] = set()
        before = len(lengths)
        for line in text.split("\n"):
            for at in range(0, max(len(line), 1), LINE_CHARS):
                piece = line[at : at + LINE_CHARS].strip()
                group.append(piece.replace("\n", " "))
                key = hash(piece)
                repeats.append(key in seen and piece != "")
                seen.add(key)
                lengths.append(len(piece))
                held += len(piece)
                if held > GROUP_CHARS:
                    found.append(measured(group))
                    group, held = [], 0
        sizes.append(len(lengths) - before)
    if group:
        found.append(measured(group))
    own = np.concatenate(found) if found else np.zeros((0, FEATURES), np.float32)
    own[:, -1] = repeats
    sizes = np.array(sizes, np.int64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(sizes)
    before[ends - sizes], after[ends - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), np.array(lengths, np.int64), sizes


class Chains:
    """Lines of several chains, laid out so that all first lines come first, then all second ones, and so on."""

    def __init__(self, sizes: np.ndarray):
        rank = np.argsort(np.argsort(-sizes, kind="stable"), kind="stable")
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.order = np.lexsort((np.repeat(rank, sizes), place))
        self.steps = np.bincount(place)
        self.starts = np.cumsum(self.steps) - self.steps

    def marginals(self, logits: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line the probability of being good, and for each line but first ones those of the four pairs of labels with the line before.

        ``logits`` are the lines' own scores.  The pairs come in the order of the chains, first lines with zeros.
        """
        good = sigmoid(logits[self.order])
        own, follow = np.stack([1 - good, good], 1) + 1e-12, np.exp(pairs - pairs.max())
        ahead, behind = own.copy(), np.ones_like(own)
        for last, at, n in zip(self.starts, self.starts[1:], self.steps[1:], strict=False):
            ahead[at : at + n] *= ahead[last : last + n] @ follow
            ahead[at : at + n] /= ahead[at : at + n].sum(1, keepdims=True)
        both = np.zeros((len(own), 2, 2))
        for k in range(len(self.steps) - 1, 0, -1):
            at, n, last = self.starts[k], self.steps[k], self.starts[k - 1]
            later = own[at : at + n] * behind[at : at + n]
            joint = ahead[last : last + n, :, None] * follow * later[:, None]
            both[at : at + n] = joint / joint.sum((1, 2), keepdims=True)
            back = later @ follow.T
            behind[last : last + n] = back / back.sum(1, keepdims=True)
        share = ahead * behind
        out = np.empty(len(own))
        out[self.order] = share[:, 1] / share.sum(1)
        return out, both


def fit(features: np.ndarray, sizes: np.ndarray, good: np.ndarray, steps: int = 250, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and pairs for texts of ``sizes`` lines that are ``good`` (1) or not (0), each text and label weighing the same."""
    cut = [[min(CHAIN, n - at) for at in range(0, n, CHAIN)] for n in sizes]
    chains = Chains(np.array([n for c in cut for n in c]))
    wanted = np.repeat(good, sizes)
    weight = np.repeat(1 / sizes / np.maximum(np.bincount(good, minlength=2), 1)[good], sizes)
    ordered_wanted, ordered_weight = wanted[chains.order], weight[chains.order]
    later = np.arange(len(wanted)) >= chains.steps[0]
    true_pairs = np.zeros((len(wanted), 2, 2))
    true_pairs[np.arange(len(wanted)), ordered_wanted, ordered_wanted] = later
    theta = np.zeros(features.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        found, both = chains.marginals(features @ theta[:-4].astype(np.float32), theta[-4:].reshape(2, 2))
        slope = np.append((weight * (found - wanted)).astype(np.float32) @ features, ((both - true_pairs) * ordered_weight[:, None, None]).sum(0))
        slope += decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        theta -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def text_scores(features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, lines: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The log odds of each text's mean probability of a good character."""
    found, _ = Chains(sizes).marginals(features @ lines, pairs)
    first = np.cumsum(sizes) - sizes
    mean = np.add.reduceat(found * (lengths + 1), first) / np.add.reduceat(lengths + 1, first)
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: dict[int, int] = TRAINING_TEXTS, n_lines: int = TRAINING_LINES) -> Field:
    """A field learned from about ``per_label[x]`` documents of each label ``x``, with ``n_lines`` lines at most.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Chosen texts are read whole.  Documents
    with contradicting labels are not used; without two labels to tell apart, every text scores 0.5.
    """

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, lengths, sizes = described(t.as_py() for t in batch["text"])
            ends = np.cumsum(sizes)
            parts = [(features[e - n : e].tobytes(), lengths[e - n : e].tobytes()) for e, n in zip(ends, sizes, strict=True)]
            found = [pa.array([p[k] for p in parts], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(sizes), *found], ["doc_id", "label", "n", "features", "lengths"])

    sample = labelled_sample(docs, labels, "quality", per_label).select("doc_id", "label", "text")
    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = within(sample.mapInArrow(featured, f"doc_id {kind}, label int, n long, features binary, lengths binary"), "n", n_lines)
    rows = rows.sort("doc_id").toArrow().to_pylist()
    good, sizes = (np.array([r[k] for r in rows], np.int64) for k in ("label", "n"))
    if len(set(good)) < 2:
        return Field(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), np.array([1.0, 0.0]))
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(sizes.sum(), -1)
    lengths = np.frombuffer(b"".join(r["lengths"] for r in rows), np.int64)
    lines, pairs = fit(features, sizes, good)
    return Field(lines, pairs, calibrated(text_scores(features, lengths, sizes, lines, pairs), good))


def score_quality(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs`` from its whole ``text``: how likely it is good.  Null texts are scored like empty ones."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(0)
            if len(batch):
                slope, offset = field.scale
                found = sigmoid(slope * text_scores(*described(t.as_py() or "" for t in batch["text"]), field.lines, field.pairs) + offset)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """True for the fifth of the documents whose labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_line_quality(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    field = learn_quality(docs, spark.read.parquet(f"{source}/labels.parquet").where(~held_out()))
    found = score_quality(docs, field)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
