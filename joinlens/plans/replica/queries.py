"""Reports on the raw replica: current state, repeated ids, nulls and lateness.

A replica holds one row per synced version of an object.  The current state
of a table keeps, per id, the version with the greatest ``synced_at``; rows
equal in id and ``synced_at`` are copies of one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.operators.latest import current_state, snapshot_as_of
from joinlens.plans.common import output_path, write_table
from joinlens.sources.schemas import PAYMENT_TABLES
from joinlens.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def current_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Current state of ``table``: one row per id, its most recently synced version (lazy)."""
    return current_state(read_table(spark, source, table))


def write_current_state(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Write the current state of ``table`` as a new version under ``target`` and return it."""
    return write_table(current_table(spark, source, table), target)


def _current_report(table: str):
    def report(spark: SparkSession, source: str) -> DataFrame:
        return write_current_state(spark, source, table, output_path(spark, "current", table))

    report.__name__ = f"replica_current_state_{table}"
    report.__doc__ = (
        f"Write the current state of the {table} replica (newest version per id), "
        "replacing the previous table, and return it."
    )
    return report


replica_current_state_payment_intent = _current_report("payment_intent")
replica_current_state_charge = _current_report("charge")
replica_current_state_balance_transaction = _current_report("balance_transaction")
replica_current_state_refund = _current_report("refund")
replica_current_state_dispute = _current_report("dispute")


def charge_snapshot_as_of(spark: SparkSession, source: str, as_of: str = "2025-01-01") -> DataFrame:
    """The charge table as the replica knew it at ``as_of``: newest version synced by then, per id."""
    return snapshot_as_of(read_table(spark, source, "charge"), as_of)


def id_stats(df: DataFrame, key: str = "id", version: str = "synced_at") -> DataFrame:
    """Per id: rows, distinct versions and distinct whole rows (NULLs equal).

    The table is hash-partitioned by id once; counting distinct whole rows
    (grouping by every column) and then reducing per id both reuse that
    partitioning, so the job shuffles the table a single time.
    """
    by_id = df.repartition(key)
    distinct_rows = by_id.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(key).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.countDistinct(version).cast("long").alias("version_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )


def duplicate_ids_report(spark: SparkSession, source: str) -> DataFrame:
    """Ids on more than one row of a replica table, with rows, versions and exact copies."""
    frames = []
    for t in PAYMENT_TABLES:
        stats = id_stats(read_table(spark, source, t)).where(F.col("row_count") >= 2)
        frames.append(
            stats.select(
                F.lit(t).alias("table_name"),
                "id",
                "row_count",
                "version_count",
                (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
            )
        )
    return _union(frames)


def key_uniqueness_report(spark: SparkSession, source: str) -> DataFrame:
    """Per table: rows, distinct ids, repeated ids, distinct versions and exact-copy rows."""
    frames = []
    for t in PAYMENT_TABLES:
        stats = id_stats(read_table(spark, source, t))
        frames.append(
            stats.agg(
                F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.count("id").cast("long").alias("distinct_ids"),
                F.count_if(F.col("row_count") >= 2).cast("long").alias("repeated_ids"),
                F.coalesce(F.sum("version_count"), F.lit(0)).cast("long").alias("distinct_versions"),
                F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("_distinct_rows"),
            ).select(
                F.lit(t).alias("table_name"),
                "row_count",
                "distinct_ids",
                "repeated_ids",
                "distinct_versions",
                (F.col("row_count") - F.col("_distinct_rows")).alias("exact_copy_rows"),
            )
        )
    return _union(frames)


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """NULL count and fraction of every column of every replica table.

    One aggregate per table computes all counts in a single scan; ``stack``
    turns the wide row into one row per column.
    """
    frames = []
    for t in PAYMENT_TABLES:
        df = read_table(spark, source, t)
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(df.columns))
        long = counts.selectExpr("_rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)")
        frames.append(
            long.select(
                F.lit(t).alias("table_name"),
                "column_name",
                F.col("_rows").cast("long").alias("row_count"),
                F.col("null_count").cast("long"),
                F.try_divide(F.col("null_count").cast("double"), F.nullif(F.col("_rows"), F.lit(0))).alias(
                    "null_fraction"
                ),
            )
        )
    return _union(frames)


# Lateness bands (synced_at - created), in order: name and upper bound in hours (None: unbounded).
LATENESS_BANDS = (("lt_1h", 1), ("1h_2d", 48), ("2d_7d", 168), ("ge_7d", None))


def _band(lateness_micros) -> F.Column:
    expr = None
    for name, hours in LATENESS_BANDS:
        if hours is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = lateness_micros < F.lit(hours * 3_600_000_000)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Rows per table and lateness band (synced_at - created); all 20 combinations present."""
    frames = []
    for t in PAYMENT_TABLES:
        df = read_table(spark, source, t)
        late = F.unix_micros("synced_at") - F.unix_micros("created")
        frames.append(df.select(F.lit(t).alias("table_name"), _band(late).alias("band")))
    counts = _union(frames).groupBy("table_name", "band").agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.createDataFrame(
        [(t, b) for t in PAYMENT_TABLES for b, _ in LATENESS_BANDS], "table_name string, band string"
    )
    return grid.join(counts, ["table_name", "band"], "left").select(
        "table_name", "band", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def approx_distinct_ids(spark: SparkSession, source: str, lg_config_k: int = 16) -> DataFrame:
    """Exact rows and an HLL sketch estimate of distinct ids per table, in one pass each.

    The sketch has 2^``lg_config_k`` buckets (relative standard error about
    1.04 / 2^(k/2), 0.4% for k = 16) and is merged across tasks as one
    binary value, so memory stays fixed however many ids there are.
    """
    frames = [
        read_table(spark, source, t).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("long").alias("approx_distinct_ids"),
        )
        for t in PAYMENT_TABLES
    ]
    return _union(frames)
