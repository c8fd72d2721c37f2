"""Defaults shared by the payment reports, and where jobs write their tables."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed

# Audit window of the join reports: [start, end), UTC.
AUDIT_START = "2024-09-01"
AUDIT_END = "2025-05-01"
# Lower bound of the payment overview; it has no upper bound.
OVERVIEW_START = "2024-09-01"

# Session setting naming the folder where jobs write their tables.
OUTPUT_DIR_CONF = "joinlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names: ``spark.checkpoint.dir``, else the context's."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    return spark.sparkContext.getCheckpointDir()


# Largest table, in rows, that a report broadcasts to every task; larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else ``df`` unhinted.

    The size is measured, not estimated: ``df`` is checkpointed (see
    :func:`joinlens.checkpoints.checkpointed`) and at most ``max_rows + 1`` of its rows are counted,
    so the check and the join read the same rows.  Beyond the bound the join
    shuffles both sides and adaptive execution splits skewed partitions.
    """
    small = checkpointed(df)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``joinlens.output.dir``, else a folder under the checkpoint folder.

    Both name shared storage that every executor can reach.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    checkpoint = checkpoint_root(spark)
    if not checkpoint:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return os.path.join(checkpoint, "joinlens")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """Streaming checkpoint folder for a job.

    It lives beside the job's output tables, so the record of processed input
    and the state written from it can never belong to different runs.
    """
    return os.path.join(output_root(spark), "_checkpoints", *parts)


def new_version(path: str) -> str:
    """A new folder under ``path``, named by the time, for one run's tables.

    Runs never replace each other's tables, so a failed one loses nothing: the newest folder whose tables have Spark's ``_SUCCESS`` file is current.
    """
    return os.path.join(path, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to Parquet in a new version under ``path``."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def sql_text(package: str, name: str) -> str:
    """Text of ``<name>.sql`` shipped beside the queries of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
