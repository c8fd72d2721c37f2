"""Bounded-memory frequency sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float, counters: int = 10_000) -> DataFrame:
    """Keys whose estimated row count reaches ``min_share`` of all rows, NULL keys included in the total.

    Columns: ``key``, ``estimate`` and ``total_rows``.  One pass keeps a frequent-items sketch of
    at most ``counters`` keys per task, so no row per distinct key is shuffled.  An estimate is off
    by at most ``3.5 / counters`` of all rows, and exact while there are no more keys than counters.
    """
    most = min(counters, ceil(2 / min_share))  # no more keys can reach the share
    sketch = F.expr(f"approx_top_k(key, {most}, {counters}) FILTER (WHERE key IS NOT NULL)")
    found = df.select(F.col(key).cast("string").alias("key")).agg(sketch.alias("top"), F.count(F.lit(1)).alias("total_rows"))
    return found.select(F.inline("top").alias("key", "estimate"), "total_rows").where(F.col("estimate") >= F.col("total_rows") * min_share)
