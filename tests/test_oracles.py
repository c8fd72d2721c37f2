"""Every report that has a SQL statement beside it must return the same rows as that SQL.

The SQL files are independent statements of the results, written the direct
way (row-level joins, ROW_NUMBER windows) and run by DuckDB over the same
Parquet files; the Spark code uses the scalable rewrites.  Both the regular
tables and a small copy full of NULLs, repeats and repeated keys are checked.
"""

from __future__ import annotations

import importlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from joinlens.plans.common import sql_text
from tests.oracle import assert_same_rows, duckdb_views


def _report(package: str, name: str):
    return getattr(importlib.import_module(f"{package}.queries"), name)


def test_straddling_pairs_with_null_times(spark, sf001, tmp_path):
    for table in ("charge", "payment_intent"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        created = F.when(F.crc32("id") % 3 > 0, F.col("created"))
        pq.write_table(rows.withColumn("created", created).toArrow(), tmp_path / f"{table}.parquet")
    con = duckdb_views(str(tmp_path), ("charge", "payment_intent"))
    df = _report("joinlens.plans.audit", "window_straddle_pairs")(spark, str(tmp_path))
    assert df.where("charge_created IS NULL").count() and df.where("pi_created IS NULL").count()
    assert_same_rows(df, con, sql_text("joinlens.plans.audit", "window_straddle_pairs"))


def test_ingest_counts_match_sql(spark, sf001, duck_sf001):
    from joinlens.sources.ingest import ingest_replica_tables

    df = ingest_replica_tables(spark, sf001)
    assert_same_rows(df, duck_sf001, sql_text("joinlens.sources", "ingest_replica_tables"))


def test_ingest_counts_match_sql_on_odd_tables(spark, odd, duck_odd):
    from joinlens.sources.ingest import ingest_replica_tables

    df = ingest_replica_tables(spark, odd)
    assert_same_rows(df, duck_odd, sql_text("joinlens.sources", "ingest_replica_tables"))
