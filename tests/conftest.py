"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.oracle import duckdb_views


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="joinlens-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("joinlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("joinlens.output.dir", os.path.join(scratch, "out"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    named = session.conf.get("spark.checkpoint.dir", None)
    session.sparkContext.setCheckpointDir(named or os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duckdb_views(odd)
    yield con
    con.close()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="joinlens-case-")
