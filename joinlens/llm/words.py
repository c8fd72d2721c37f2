"""Words and word shingles of whole texts, as built-in column expressions.

Words are runs of ASCII letters, digits and characters outside ASCII.  Two words
are equal if they differ at most in the case of A-Z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A table is broadcast in blocks of at most this many bytes of words.
BLOCK_BYTES = 32 << 20


def words(text: str) -> Column:
    """The words of a text column, as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), "")


def spelled(words: Column) -> Column:
    """The words of an array in one string that equal words share."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def shingle_key(words: str, at: Column, size: int) -> Column:
    """Hash of the ``size`` words of an array from number ``at``; other words can share it."""
    return F.xxhash64(F.lower(F.concat_ws(" ", *(F.get(words, at + k) for k in range(size)))))


def shingle_places(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, words, n_words, at, key)``: one row per word of ``text``, with the shingle that starts there.

    A document without words has one row with ``at`` 0.  The key is taken after the words
    are laid out in rows, which keeps it in generated code.
    """
    split = docs.select("doc_id", words("text").alias("words"))
    rows = split.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    at = F.coalesce("at", F.lit(0))
    return rows.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), at.alias("at"), shingle_key("words", at, size).alias("key"))


def blocks(table: DataFrame, key: str, n_bytes: Column, block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """``table`` cut by the hash of ``key`` into parts whose ``n_bytes`` sum to about ``block_bytes`` at most."""
    total = table.agg(F.sum(n_bytes)).first()[0] or 0
    n = int(total // block_bytes) + 1
    if n == 1:
        return [table]
    return [table.where(F.pmod(F.xxhash64(F.lit(n), key), F.lit(n)) == k) for k in range(n)]
