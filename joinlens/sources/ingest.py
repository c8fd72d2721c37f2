"""Ingest the raw replica files into clean, date-partitioned tables.

All five files are checked against their declared schemas before anything is
written, so a missing or mistyped column fails the whole job up front.  A row
is quarantined, with its reason, when ``id``, ``created`` or ``synced_at`` is
NULL; every other row (repeats and exact copies included) is kept unchanged.
Clean tables are partitioned by the UTC date of ``created``; rows are
range-partitioned on (date, id) first, so each task writes a few large files
for a narrow span of dates however the input is ordered.  Both outputs are
replaced on every run, so rerunning on the same input leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.functions.time import utc_date
from joinlens.plans.common import new_version, output_path
from joinlens.sources.schemas import PAYMENT_TABLES
from joinlens.sources.tables import read_table

REQUIRED = ("id", "created", "synced_at")
PARTITION_COL = "created_date"


def invalid_reason() -> F.Column:
    """Why a row cannot be ingested, or NULL when it can."""
    problems = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in REQUIRED]
    joined = F.concat_ws("; ", *problems)
    return F.when(joined != "", joined)


def ingest_tables(spark: SparkSession, source: str, target: str, tables=PAYMENT_TABLES) -> DataFrame:
    """Validate and write every table; return one row of counts per table."""
    checked = {t: read_table(spark, source, t) for t in tables}
    for t, df in checked.items():
        tagged = df.withColumn("_reason", invalid_reason())
        clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
        clean = clean.withColumn(PARTITION_COL, utc_date("created"))
        clean = clean.repartitionByRange(F.col(PARTITION_COL), F.col("id"))
        clean.write.partitionBy(PARTITION_COL).parquet(os.path.join(target, t))
        bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "quarantine_reason")
        bad.write.parquet(os.path.join(target, "_quarantine", t))
    counts = []
    for t in tables:
        # Each count enters as a scalar subquery: input rows, and rows found in each output.
        read = checked[t].agg(F.count(F.lit(1))).scalar()
        written = spark.read.parquet(os.path.join(target, t)).agg(F.count(F.lit(1))).scalar()
        held = spark.read.parquet(os.path.join(target, "_quarantine", t)).agg(F.count(F.lit(1))).scalar()
        counts.append(
            spark.range(1).select(
                F.lit(t).alias("table_name"),
                read.cast("long").alias("rows_read"),
                written.cast("long").alias("rows_written"),
                held.cast("long").alias("rows_quarantined"),
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_replica_tables(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the five replica tables under the session's output folder and report the counts."""
    return ingest_tables(spark, source, new_version(output_path(spark, "ingest")))
