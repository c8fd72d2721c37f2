"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words.  A word enters as the sum of a vector of its own
and the mean of the vectors of its character trigrams, so unseen spellings still mean
something.  Both directions' states are pooled by attention into one score per
window.  Windows overlap and cover the whole text, and the worst one counts.

Training runs in numpy on all windows of a bounded number of labelled texts.  A toxic text need not be
toxic everywhere: after the first passes only its worst window counts as an example.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.llm.samples import calibrated, labelled_sample, sigmoid, within

WORD = re.compile(r"[^\W\d_]+")
WINDOW, STRIDE = 48, 36
WORD_BUCKETS, BUCKETS, WIDTH, STATE = 1 << 15, 1 << 12, 16, 12
# About how many texts of each label to learn from, and how many windows of each label at most.
TRAINING_TEXTS, TRAINING_WINDOWS = {0: 4500, 1: 1500}, 12_000
# Words whose network inputs a task remembers, and windows that it scores at once.
KNOWN_WORDS = 150_000
BATCH = 512

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {
        "word": (WORD_BUCKETS, WIDTH), "char": (BUCKETS, WIDTH), "in": (WIDTH, 6 * STATE), "bias": (6 * STATE,),
        "left": (STATE, 3 * STATE), "right": (STATE, 3 * STATE), "look": (2 * STATE,), "out": (2 * STATE,), "base": (1,),
    }
    return {k: (rng.normal(size=s) * (0.3 if k not in ("word", "bias", "base") else 0)).astype(np.float32) for k, s in shapes.items()}


def spellings(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word, those of all words' trigrams one after another, and where each word's begin."""
    own = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words)) % WORD_BUCKETS
    code = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    first = np.cumsum(sizes) - sizes
    mixed = code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77) ^ code[2:] * np.uint32(0xC2B2AE3D)
    inside = np.ones(len(code), bool)
    inside[np.concatenate([first + sizes - 1, first + sizes - 2])] = False
    grams = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20))[inside[:-2]]
    return own.astype(np.int64), grams.astype(np.int64), first - 2 * np.arange(len(words))


def word_vectors(w: Weights, spelled: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    own, grams, first = spelled
    sizes = np.diff(np.append(first, len(grams)))[:, None]
    return w["word"][own] + np.add.reduceat(w["char"][grams], first, axis=0) / sizes


def run(x: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States ``(time, window, STATE)`` of a gated recurrent layer with inputs ``x`` and recurrent weights ``u``."""
    h = np.zeros((x.shape[1], STATE), np.float32)
    out = np.empty((*x.shape[:2], STATE), np.float32)
    for t in range(len(x)):
        back = h @ u
        gates = sigmoid(x[t, :, : 2 * STATE] + back[:, : 2 * STATE])
        z, r = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[t, :, 2 * STATE :] + r * back[:, 2 * STATE :])
        if keep is not None:
            keep.append((h, back, z, r, new))
        h = new + z * (h - new)
        out[t] = h
    return out


def run_back(d_out: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``u``, from those of the states that :func:`run` gave."""
    d_x, d_u = np.empty((*d_out.shape[:2], 3 * STATE), np.float32), np.zeros_like(u)
    d_h = np.zeros(d_out.shape[1:], np.float32)
    for t in reversed(range(len(d_out))):
        h, back, z, r, new = kept[t]
        d_h = d_h + d_out[t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * back[:, 2 * STATE :] * r * (1 - r)
        d_x[t] = np.concatenate([d_z, d_r, d_new], 1)
        d_back = np.concatenate([d_z, d_r, d_new * r], 1)
        d_u += h.T @ d_back
        d_h = d_h * z + d_back @ u.T
    return d_x, d_u


def window_logits(w: Weights, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """A score per window from inputs ``x`` of shape (time, window, both directions); ``real`` is false past a text's end."""
    kept = ([], []) if keep is not None else (None, None)
    states = np.concatenate([run(x[:, :, : 3 * STATE], w["left"], kept[0]), run(x[::-1, :, 3 * STATE :], w["right"], kept[1])[::-1]], 2)
    look = np.where(real, states @ w["look"], -30)
    share = np.exp(look - look.max(0)) * real
    share /= np.maximum(share.sum(0), 1e-9)
    pooled = (share[:, :, None] * states).sum(0)
    if keep is not None:
        keep.update(kept=kept, states=states, share=share, pooled=pooled)
    return pooled @ w["out"] + w["base"][0]


def gathered(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows: the sum of those ``rows`` whose ``index`` is the row's number."""
    return np.stack([np.bincount(index, column, n) for column in rows.T], 1).astype(np.float32)


def gradients(w: Weights, spelled: tuple, places: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> Weights:
    """Gradients of the weighted logistic loss over windows of word numbers ``places``, -1 past a text's end."""
    vectors = np.vstack([word_vectors(w, spelled), np.zeros((1, WIDTH), np.float32)])
    inputs = vectors[places.T]
    real, keep = (places >= 0).T, {}
    logits = window_logits(w, inputs @ w["in"] + w["bias"], real, keep)
    d = ((sigmoid(logits) - wanted) * weight / weight.sum()).astype(np.float32)
    states, share = keep["states"], keep["share"]
    d_pooled = d[:, None] * w["out"]
    d_share = (states * d_pooled).sum(2)
    d_look = share * (d_share - (share * d_share).sum(0))
    d_states = share[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
    left, d_left = run_back(d_states[:, :, :STATE], w["left"], keep["kept"][0])
    right, d_right = run_back(d_states[::-1, :, STATE:], w["right"], keep["kept"][1])
    d_x = np.concatenate([left, right[::-1]], 2)
    d_vectors = gathered(places.T.ravel() % len(vectors), (d_x @ w["in"].T).reshape(-1, WIDTH), len(vectors))
    own, grams, first = spelled
    sizes = np.diff(np.append(first, len(grams)))
    d_word = gathered(own, d_vectors[:-1], WORD_BUCKETS)
    d_char = gathered(grams, np.repeat(d_vectors[:-1] / sizes[:, None], sizes, axis=0), BUCKETS)
    return {
        "word": d_word, "char": d_char, "in": np.tensordot(inputs, d_x, ((0, 1), (0, 1))), "bias": d_x.sum((0, 1)), "left": d_left,
        "right": d_right, "look": np.tensordot(d_look, states, 2), "out": d @ keep["pooled"], "base": d.sum(keepdims=True),
    }


def fit(windows: list[str], text: np.ndarray, toxic: np.ndarray, passes: int = 4, hidden: float = 0.3, decay: float = 1e-3, seed: int = 0) -> Weights:
    """Train on ``windows``; ``text`` numbers the text of each and ``toxic`` is its label.

    A share ``hidden`` of the words is blanked at random, so that no single word is learned by heart.
    The weights end with the scale that turns a text's worst window into a probability.
    """
    seen: dict[str, int] = {}
    places = np.full((len(windows), WINDOW), -1)
    for i, words in enumerate(map(str.split, windows)):
        places[i, : len(words)] = [seen.setdefault(x, len(seen)) for x in words]
    names, w, rng = list(seen), new_weights(seed), np.random.default_rng(seed)
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    step = 0
    logits = rng.random(len(windows))
    for k in range(passes):
        worst = np.zeros(len(windows), bool)
        order = np.lexsort((-logits, text))
        worst[order[np.append(True, np.diff(text[order]) > 0)]] = True
        used = rng.permutation(np.flatnonzero(worst | (toxic == 0) if k > 1 else np.ones(len(windows), bool)))
        balance = (toxic[used] == 0).sum() / max((toxic[used] == 1).sum(), 1) / 3
        for at in range(0, len(used), 256):
            part = used[at : at + 256]
            shown = np.where(rng.random((len(part), WINDOW)) < hidden, -1, places[part])
            grad = gradients(w, *_few_words(names, shown), toxic[part], np.where(toxic[part] == 1, max(balance, 1.0), 1.0))
            step += 1
            for name, g in grad.items():
                g = g + decay * w[name] * (name not in ("bias", "base"))
                m[name] = 0.9 * m[name] + 0.1 * g
                v[name] = 0.99 * v[name] + 0.01 * g * g
                w[name] -= (0.01 * (m[name] / (1 - 0.9**step)) / (np.sqrt(v[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        for at in range(0, len(windows), BATCH):
            spelled, numbered = _few_words(names, places[at : at + BATCH])
            inputs = np.vstack([word_vectors(w, spelled) @ w["in"] + w["bias"], w["bias"][None]])
            logits[at : at + BATCH] = window_logits(w, inputs[numbered.T], (numbered >= 0).T)
    first = np.unique(text, return_index=True)[1]
    top = np.full(text.max() + 1, -np.inf)
    np.maximum.at(top, text, logits)
    w["scale"] = calibrated(top[text[first]], toxic[first])
    return w


def _few_words(names: list[str], places: np.ndarray) -> tuple[tuple, np.ndarray]:
    """The spellings of the words in some windows, and the windows with these words' numbers."""
    words, inverse = np.unique(places, return_inverse=True)
    return spellings([names[x] for x in words if x >= 0] or ["-"]), inverse.reshape(places.shape) - int(words[0] < 0)


def spans(n_words: int) -> range:
    """Where the overlapping windows of a text begin; the last one reaches its end."""
    return range(0, max(n_words - WINDOW, 0) + STRIDE, STRIDE) if n_words > WINDOW else range(1)


class Scorer:
    """Scores whole texts, remembering the network inputs of words met before."""

    def __init__(self, weights: Weights):
        self.w = weights
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = defaultdict(count(1).__next__)
        self.inputs = self.w["bias"][None].copy()
        self.fill = 1

    def numbers(self, words: list[str]) -> np.ndarray:
        """The rows of ``inputs`` for ``words``; words not met before get the next ones."""
        if self.fill > KNOWN_WORDS:
            self.forget()
        found = np.array(list(map(self.seen.__getitem__, words)), np.int64)
        if new := list(islice(reversed(self.seen), len(self.seen) + 1 - self.fill))[::-1]:
            end = self.fill + len(new)
            if end > len(self.inputs):
                self.inputs = np.resize(self.inputs, (2 * end, self.inputs.shape[1]))
            self.inputs[self.fill : end] = word_vectors(self.w, spellings(new)) @ self.w["in"] + self.w["bias"]
            self.fill = end
        return found

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        worst = np.full(len(texts), -np.inf)
        group: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower())
            for at in range(0, max(len(words), 1), STRIDE * 1000):  # a very long text in several parts
                part = words[at : at + STRIDE * 999 + WINDOW]
                group.append((i, part))
                size += len(part) // STRIDE + 1
                if size >= BATCH:
                    self.score(group, worst)
                    group, size = [], 0
        self.score(group, worst)
        slope, offset = self.w["scale"]
        return sigmoid(slope * worst + offset)

    def score(self, group: list[tuple[int, list[str]]], worst: np.ndarray) -> None:
        if not group:
            return
        numbers = np.concatenate([self.numbers([x for _, words in group for x in words]), np.zeros(WINDOW, np.int64)])
        starts, ends, owners, at = [], [], [], 0
        for owner, words in group:
            for start in spans(len(words)):
                starts.append(at + start)
                owners.append(owner)
                ends.append(at + len(words))
            at += len(words)
        places = np.array(starts)[None] + np.arange(WINDOW)[:, None]
        real = places < np.array(ends)[None]
        places = np.where(real, numbers[places], 0)
        np.maximum.at(worst, owners, window_logits(self.w, self.inputs[places], real))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: dict[int, int] = TRAINING_TEXTS, n_windows: int = TRAINING_WINDOWS) -> Weights:
    """Weights learned from about ``per_label[x]`` texts of each label ``x``, with ``n_windows`` windows at most.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Texts are chosen by hash and read
    whole.  Documents without a label, or with contradicting ones, are not used.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = []
            for text in batch["text"]:
                words = WORD.findall(text.as_py().lower())
                windows.append([" ".join(words[s : s + WINDOW]) for s in spans(len(words))])
            lists = [pa.array(map(len, windows), pa.int64()), pa.array(windows, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *lists], ["doc_id", "label", "n", "windows"])

    sample = labelled_sample(docs, labels, "toxic", per_label).select("doc_id", "label", "text")
    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = within(sample.mapInArrow(cut, f"doc_id {kind}, label int, n long, windows array<string>"), "n", n_windows)
    rows = rows.select("label", "windows").sort("label", "windows").toArrow().to_pylist()
    windows = [(i, r["label"], w) for i, r in enumerate(rows) for w in r["windows"]]
    if not windows:
        return new_weights() | {"out": np.zeros(2 * STATE, np.float32), "scale": np.array([1.0, -3.0])}
    return fit([w for *_, w in windows], np.array([i for i, *_ in windows]), np.array([t for _, t, _ in windows]))


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs`` from its whole ``text``; null texts are scored like empty ones."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(weights)
        for batch in batches:
            found = score([t.as_py() or "" for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.astype(float))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """True for the fifth of the documents whose labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    weights = learn_toxicity(docs, spark.read.parquet(f"{source}/labels.parquet").where(~held_out()))
    found = score_toxicity(docs, weights)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
