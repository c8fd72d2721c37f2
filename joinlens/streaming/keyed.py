"""Keyed tables kept up to date from micro-batches, on plain Parquet.

A keyed table stores versions of rows under ``<path>/batch=<id>/``; reading it
keeps, per key, the row with the greatest version (merge on read).  Each
micro-batch is reduced to its newest row per key and written to its own folder
without reading what is stored, so its cost doesn't grow with the table.  A
batch that is replayed after a failure rewrites the same folder instead of
adding duplicates, and a late, older version never wins over a newer one.

Streaming checkpoints record which input has been processed; together with
the idempotent batch folders this gives exactly-once results across restarts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from joinlens.operators.latest import latest_per_key

BATCH_COL = "batch"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def source_tag(source: str) -> str:
    """Short stable tag of an input location, so state for different inputs never mixes.

    A URI is taken as it is; a local path and its ``file:`` URI have the same tag.
    """
    path = re.sub(r"^file:/+", "/", source)
    if ":/" not in path:
        path = os.path.abspath(path)
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored versions of a keyed table, or None before its first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_rows(log: DataFrame, key, version: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the newest of the stored rows ``log`` (``columns`` in order)."""
    cols = list(columns) if columns is not None else [c for c in log.columns if c != BATCH_COL]
    keys = _keys(key)
    order = [version] + [c for c in cols if c not in keys and c != version]
    latest = latest_per_key(log.select(*cols), keys, order, cols=[c for c in cols if c not in keys])
    return latest.select(*cols)


def read_keyed(
    spark: SparkSession, path: str, key, version: str, columns: Sequence[str] | None = None
) -> DataFrame | None:
    """The keyed table at ``path``, or None before its first batch."""
    log = read_log(spark, path)
    return None if log is None else newest_rows(log, key, version, columns)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, key, version: str) -> None:
    """Merge one micro-batch into the keyed table at ``path``."""
    keys = _keys(key)
    cols = batch.columns
    order = [version] + [c for c in cols if c not in keys and c != version]
    newest = latest_per_key(batch, keys, order, cols=[c for c in cols if c not in keys]).select(*cols)
    newest.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch's rows to ``path`` idempotently (one folder per batch)."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))
