"""Joins of a large table with a smaller one of which a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is hot, so at most a thousand are.
HOT_SHARE = 1e-3
PIECES = 64


def spread_left_join(large: DataFrame, small: DataFrame, key: str, hot_share: float = HOT_SHARE, pieces: int = PIECES) -> DataFrame:
    """``large`` left joined with ``small`` on the column ``key``, with the rows of hot keys spread over ``pieces`` tasks.

    Rows of ``small`` are copied once for each piece of a hot key only.  A null key matches nothing.
    """
    counts = large.where(F.col(key).isNotNull()).groupBy(key).count()
    total = large.count()
    hot = F.broadcast(counts.where(F.col("count") > max(total * hot_share, pieces)).select(key, F.lit(True).alias("hot")))
    cut = F.when(F.col("hot"), F.lit(pieces)).otherwise(1)
    left = large.join(hot, key, "left").withColumn("piece", F.when(F.col("hot"), F.pmod(F.xxhash64(*large.columns), F.lit(pieces)).cast("int")).otherwise(0)).drop("hot")
    right = small.join(hot, key, "left").withColumn("piece", F.explode(F.sequence(F.lit(0), cut - 1))).drop("hot")
    return left.join(right, [key, "piece"], "left").drop("piece")
