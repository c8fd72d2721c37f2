"""Reject texts whose characters and common words are spread unlike those of their language.

For each language a reference is summed over all documents: how often each class of
characters and each common word occurs.  A document is compared with the reference by the
Jensen-Shannon distance.  A few words can't show a distribution, so there is a least length,
and short documents and references of few words are allowed a wider distance.  A document
without a language is held to the nearest reference.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\v\f\r"
SYMBOL = re.compile(r"[#*$%&|<>]")
# Lower-case letters, upper-case letters, other letters, digits, spaces, line ends, sentence marks, other marks.
LOWER, UPPER, LETTER, DIGIT, SPACE, LINE, SENTENCE, MARK = range(8)
WORD_BUCKETS = 1 << 13
COMMON_WORDS = 40
MIN_WORDS = 50
MAX_REPEATED = 0.5


def _classes() -> np.ndarray:
    """The class of each character up to U+FFFF; higher ones count as marks."""
    table = np.full(1 << 16, MARK, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalpha():
            table[code] = LOWER if c.islower() else UPPER if c.isupper() else LETTER
        elif c.isdigit():
            table[code] = DIGIT
        elif c.isspace():
            table[code] = LINE if c == "\n" else SPACE
    table[[ord(c) for c in ".,;:?'\"()-"]] = SENTENCE
    return table


CLASSES = _classes()


def character_classes(text: str) -> np.ndarray:
    """How many characters of each class ``text`` has."""
    counts = np.zeros(8, np.int64)
    for at in range(0, len(text), 1 << 20):
        code = np.frombuffer(text[at : at + (1 << 20)].encode("utf-32-le", "replace"), np.uint32)
        counts += np.bincount(CLASSES[np.minimum(code, 0xFFFF)], minlength=8)
    return counts


def word_buckets(words: Iterable[str], n: int) -> np.ndarray:
    """The bucket of each of ``n`` words."""
    return np.fromiter(map(zlib.crc32, map(str.encode, words)), np.int64, n) % WORD_BUCKETS


def _language_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            text = text.as_py() or ""
            counts = sums.setdefault(lang, np.zeros(WORD_BUCKETS + 8, np.int64))
            counts[WORD_BUCKETS:] += character_classes(text)
            words = WORD.findall(text)
            np.add.at(counts, word_buckets(words, len(words)), 1)
    for lang, counts in sums.items():
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(counts[cells])], ["lang", "cell", "n"]
        )


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language its character classes, the buckets of its common words, and their counts with all others last.

    ``""`` has the sums of the documents without a language.  Only the common words of each
    language leave the cluster.
    """
    rows = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang"))
    counts = rows.mapInArrow(_language_counts, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    word = F.when(F.col("cell") < WORD_BUCKETS, F.struct("n", "cell"))
    classes = F.collect_list(F.when(F.col("cell") >= WORD_BUCKETS, F.struct("cell", "n")))
    summed = counts.groupBy("lang").agg(
        F.slice(F.reverse(F.array_sort(F.collect_list(word))), 1, COMMON_WORDS).alias("common"),
        F.sum(word["n"]).alias("n_words"),
        classes.alias("classes"),
    )
    out = {}
    for row in summed.where("n_words > 0").collect():
        characters = np.zeros(8)
        for cell, n in row.classes:
            characters[cell - WORD_BUCKETS] = n
        common = np.array([n for n, _ in row.common], float)
        out[row.lang] = characters, np.array([cell for _, cell in row.common], int), np.append(common, row.n_words - common.sum())
    return out


def jensen_shannon(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of histograms in the last axis, from 0 (same shares) to 1 (nothing in common); 0 if one is empty."""
    sums = a.sum(-1, keepdims=True), b.sum(-1, keepdims=True)
    p, q = a / np.maximum(sums[0], 1), b / np.maximum(sums[1], 1)
    m = (p + q) / 2
    part = lambda x: (x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, m, 1))).sum(-1)
    return np.sqrt(np.maximum((part(p) + part(q)) / 2, 0)) * ((sums[0] > 0) & (sums[1] > 0))[..., 0]


class References:
    """The references of all languages as rows of arrays, to compare a text with one or all of them.

    The sums of documents without a language are a reference only if there is no other.
    """

    def __init__(self, references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        references = {lang: x for lang, x in references.items() if lang} or references
        self.rows = {lang: slice(i, i + 1) for i, lang in enumerate(references)}
        self.characters = np.array([x for x, *_ in references.values()]).reshape(-1, 8)
        # Languages with fewer common words are filled up with a bucket that no word has.
        self.common = np.full((len(references), COMMON_WORDS), WORD_BUCKETS)
        self.counts = np.zeros((len(references), COMMON_WORDS + 1))
        for i, (_, common, counts) in enumerate(references.values()):
            self.common[i, : len(common)] = common
            self.counts[i, : len(common)], self.counts[i, -1] = counts[:-1], counts[-1]
        self.n_words = self.counts.sum(1)

    def distances(self, text: str, words: list[str], lang: str | None) -> tuple[float, float, float]:
        """Distances of the characters and words of ``text`` from its language, and how many words that has.

        Without a reference for ``lang``, it is the one with the least sum of both distances.
        """
        if not len(self.n_words):
            return 0.0, 0.0, 0.0
        rows = self.rows.get(lang, slice(None))
        own = np.bincount(word_buckets(words, len(words)), minlength=WORD_BUCKETS + 1)[self.common[rows]]
        own = np.append(own, len(words) - own.sum(1, keepdims=True), 1)
        characters, common = jensen_shannon(character_classes(text)[None], self.characters[rows]), jensen_shannon(own, self.counts[rows])
        best = int((characters + common).argmin())
        return float(characters[best]), float(common[best]), float(self.n_words[rows][best])


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text has more than once."""
    if len(words) < 4:
        return 0
    seen: dict[str, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    hit = np.zeros(len(words), bool)
    for k in range(3):
        hit[k : k + len(again)] |= again
    return int(hit.sum())


def text_measures(text: str) -> tuple[int, int, int, int, int, list[str]]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and the words themselves."""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(words), len(text) - sum(map(text.count, BLANKS)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated_words(words), words


def judge(
    docs: DataFrame, references: dict, max_characters: float = 0.22, max_words: float = 0.42, slack: float = 0.7, min_words: int = MIN_WORDS
) -> DataFrame:
    """Measures and verdict for each row ``(doc_id, text, lang)`` of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character_distance,
    word_distance, base_failed, kept``.  A text fails the base rules with fewer than ``min_words`` words or with
    over half of them in repeated windows.  Others are kept if both distances from the reference of
    ``lang`` are under their limits, widened by ``slack * sqrt(1 / n_words + 1 / m)`` for a reference of
    ``m`` words.  Null texts have no words; a text whose ``lang`` is null or has no reference is held to
    the nearest one.
    """

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = References(references)
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                text = text.as_py() or ""
                *measures, words = text_measures(text)
                n, repeated = measures[0], measures[4]
                *apart, m = known.distances(text, words, lang)
                failed = n < min_words or repeated > MAX_REPEATED * n
                more = slack * (1 / max(n, 1) + 1 / max(m, 1)) ** 0.5
                rows.append((*measures, *apart, failed, not failed and apart[0] <= max_characters + more and apart[1] <= max_words + more))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance", "base_failed", "kept"]
    types = ["long"] * 5 + ["double"] * 2 + ["boolean"] * 2
    rows = docs.select("doc_id", "text", "lang")
    schema = ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *(f"{n} {t}" for n, t in zip(names, types, strict=True))])
    return rows.mapInArrow(judged, schema)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, language_references(docs))
