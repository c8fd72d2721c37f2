"""Nearest texts by edit distance, without comparing all texts with each other.

Two edits can touch two places of a text, so of three pieces of it one stays whole.  Each target is
filed under its three pieces; a text looks its own pieces up, at the places to which up to two insertions
or deletions can have moved them.  Only texts that share a piece are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _piece(n: Column, k: Column, pieces: int) -> tuple[Column, Column]:
    """Where piece ``k`` of a text of ``n`` characters begins, and its length."""
    start = F.floor(k * n / pieces).cast("int")
    return start, F.floor((k + 1) * n / pieces).cast("int") - start


def nearest_texts(texts: DataFrame, targets: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(text, target, distance)``: the targets nearest to each text, if not further than ``max_distance``.

    ``texts`` and ``targets`` have one string column each; their repeated and null values are ignored.  The distance is the least
    number of inserted, deleted and replaced characters.  Equally near targets are all listed, and texts without one are left out.
    """
    pieces = max_distance + 1
    texts = texts.toDF("text").where("text IS NOT NULL").distinct()
    targets = targets.toDF("target").where("target IS NOT NULL").distinct()
    n, k = F.length("target"), F.col("piece")
    start, size = _piece(n, k, pieces)
    filed = targets.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).select(
        "target", F.struct(n.alias("n"), "piece", F.substr("target", start + 1, size).alias("held")).alias("key")
    )
    moves = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    tries = texts.withColumn("n", F.explode(F.transform(moves, lambda d: F.length("text") + d))).where("n >= 0")
    tries = tries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).withColumn("move", F.explode(moves))
    start, size = _piece(F.col("n"), k, pieces)
    at = start + F.col("move")
    tries = tries.where((at >= 0) & (at + size <= F.length("text"))).select("text", F.struct("n", "piece", F.substr("text", at + 1, size).alias("held")).alias("key")).distinct()
    pairs = tries.join(filed, "key").select("text", "target").distinct().withColumn("distance", F.levenshtein("text", "target", max_distance))
    least = F.min("distance").over(Window.partitionBy("text"))
    return pairs.where("distance >= 0").withColumn("least", least).where("distance = least").drop("least")
