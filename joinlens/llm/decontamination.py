"""Find benchmark items inside documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words; a document is contaminated
when enough of its words lie in occurrences of such windows.  A window is a set
of placed shingles, and a document contains it only if it contains all of them,
so one shingle per window is enough to find every candidate: the prefix of the
window when its shingles are ordered by rarity in all documents.  A candidate's
place follows from the shingle's place; it must lie inside the document, and its
words are then compared one by one.

Documents are read once and never shuffled: they meet the benchmark's shingles
in broadcast blocks of bounded size, and only places where a shingle occurs are
kept, with the words around them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.llm.words import blocks, shingle_key, shingle_places, spelled, words

WINDOW_WORDS = 13
SHINGLE_WORDS = 5


def item_shingles(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """``(item_id, spelled, n, offset, size, key)`` for each shingle of each distinct window of each item.

    A window of ``n`` words that is shorter than ``shingle`` is looked up by its single words.
    """
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
    n = F.size("words")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(n - window, F.lit(0))))
    windows = split.where(n > 0).select("item_id", "words", starts.alias("start"))
    windows = windows.select("item_id", F.slice("words", F.col("start") + 1, window).alias("window"))
    n = F.size("window")
    size = F.when(n < shingle, 1).otherwise(shingle)
    at = F.col("offset")
    return (
        windows.select("item_id", "window", n.alias("n"), size.alias("size"), F.explode(F.sequence(F.lit(0), n - size)).alias("offset"))
        .withColumn("key", F.when(F.col("size") == 1, shingle_key("window", at, 1)).otherwise(shingle_key("window", at, shingle)))
        .select("item_id", spelled(F.col("window")).alias("spelled"), "n", "offset", "size", "key")
        .distinct()
    )


def contamination(
    docs: DataFrame, items: DataFrame, min_share: float = 0.05, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per ``doc_id`` of ``docs``: how many of its words lie in benchmark windows.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored.  Returns ``doc_id, n_words, n_hit, item_ids`` (sorted) and ``contaminated``:
    at least one word is hit, and at least ``min_share`` of all.  Null and empty texts have no
    words and are never contaminated; items without words match nothing, and items without an
    id hit words but are not listed; rows that repeat an item count as one item, and rows that
    repeat a ``doc_id`` as one document.
    """
    shingles = checkpointed(item_shingles(items, window, shingle))
    sizes = [shingle] + [1] * (not shingles.where("size = 1").isEmpty())
    found = []
    for size in sizes:
        places = shingle_places(docs, size)
        for block in blocks(shingles.where(F.col("size") == size).select("key").distinct(), "key", F.lit(8)):
            found.append(_known_shingles(places, block, window))
    known = checkpointed(reduce(DataFrame.union, found))
    rarity = known.where("around IS NOT NULL").groupBy("key").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "key")).alias("rarest")
    prefixes = shingles.join(rarity, "key", "left").groupBy("item_id", "spelled", "n").agg(rarest).select("item_id", "spelled", "n", "rarest.*")
    prefixes = prefixes.where("count > 0")  # a window with a shingle that no document has occurs nowhere
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("n") <= F.col("n_words"))
    same = spelled(F.slice("around", start - F.col("first") + 1, F.col("n"))) == F.col("spelled")
    hits = (
        known.where("around IS NOT NULL").join(prefixes, "key")
        .where(F.when(inside, same).otherwise(False))
        .select("doc_id", "n_words", "item_id", start.alias("start"), (start + F.col("n")).alias("stop"))
    )
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("item_id", "string"), ("start", "int"), ("stop", "int"))]
    every = known.where("around IS NULL").select("doc_id", "n_words", *nothing)
    spans = F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "stop"))))
    per_doc = every.union(hits).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item_id")).alias("item_ids"), spans.alias("spans")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(s["stop"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("hit"),
            F.greatest(s["stop"], a["reach"]).alias("reach"),
        ),
        lambda a: a["hit"],
    )
    out = per_doc.select("doc_id", "n_words", covered.alias("n_hit"), "item_ids")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share)))


def _known_shingles(places: DataFrame, keys: DataFrame, window: int) -> DataFrame:
    """``(doc_id, n_words, at, key, first, around)`` where a shingle of ``keys`` occurs, and one row without ``around`` per document.

    ``around`` has the words from number ``first`` that a window over the shingle can reach.
    """
    joined = places.join(F.broadcast(keys.withColumn("known", F.lit(True))), "key", "left")
    first = F.greatest(F.col("at") - window, F.lit(0))
    found = joined.where(F.col("known") | (F.col("at") == 0)).select(
        "doc_id", "n_words", "at", "key", first.alias("first"), F.when(F.col("known"), F.slice("words", first + 1, 2 * window)).alias("around")
    )
    whole = F.when(F.col("at") == 0, F.array(F.lit(None).cast("array<string>"), "around")).otherwise(F.array("around"))
    return found.withColumn("around", F.explode(F.array_distinct(whole)))


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How far each document repeats the benchmark: 13-word windows, contaminated from a twentieth of the words."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
