"""Label-blind hold-out split with a guaranteed minimum share.

Rows are assigned to hash buckets of their key (``xxhash64``), so the split
depends only on the key, never on labels or row order, and is the same on
every run and every cluster.  A random fraction could fall short of the share
a quality check needs on small sets; instead the bucket counts (one row per
bucket, at most ``buckets`` rows, whatever the table size) give the smallest
bucket prefix that holds at least ``fraction`` of the rows, and every row in
that prefix is held out.  The overshoot is at most one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 4096


def key_bucket(key: str | Column, buckets: int = HOLDOUT_BUCKETS, salt: str = "holdout") -> Column:
    """Bucket in ``[0, buckets)`` of a key, from a salted 64-bit hash of its text."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(salt), k), F.lit(buckets)).cast("int")


def holdout_cutoff(df: DataFrame, key: str, fraction: float, buckets: int = HOLDOUT_BUCKETS) -> int:
    """Largest bucket that is held out so that at least ``fraction`` of ``df``'s rows are held out.

    Returns -1 for an empty ``df`` (nothing held out).
    """
    counts = df.groupBy(key_bucket(key, buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    running = counts.select(
        "bucket",
        F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    first = (
        running.where(F.col("cum") >= F.ceil(F.col("total") * F.lit(fraction)))
        .agg(F.min("bucket").alias("cutoff"))
        .first()
    )
    if first is None or first["cutoff"] is None:
        return -1
    return int(first["cutoff"])


def with_holdout(
    df: DataFrame, key: str, fraction: float, name: str = "held_out", buckets: int = HOLDOUT_BUCKETS
) -> DataFrame:
    """``df`` with a boolean column ``name``: true for at least ``fraction`` of the rows, chosen by key hash."""
    if not 0.0 <= fraction <= 1.0 or math.isnan(fraction):
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    cutoff = holdout_cutoff(df, key, fraction, buckets)
    return df.withColumn(name, key_bucket(key, buckets) <= F.lit(cutoff))
