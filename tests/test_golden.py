"""Hand-checked results on tiny made-up tables (window bounds, ties, NULL keys, fan-out)."""

from __future__ import annotations

import copy
import os

import pytest

from joinlens.plans.audit import queries as audit
from joinlens.plans.fanout import queries as fanout
from tests.fixtures import GOLDEN, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


@pytest.fixture(scope="module")
def golden_repeated_intent(spark, tmp_path_factory):
    tables = copy.deepcopy(GOLDEN)
    tables["payment_intent"].append(dict(tables["payment_intent"][1]))
    return write_tables(spark, str(tmp_path_factory.mktemp("golden2")), tables)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {t: [] for t in GOLDEN})


def test_join_audit(spark, golden):
    row = audit.join_audit(spark, golden).collect()
    assert len(row) == 1
    assert tuple(row[0]) == (5, 7, 6, 5, 2, 1, 10, 50.0, 20.0, 10.0, 9, 4)


def test_join_audit_on_empty_inputs_gives_one_row(spark, empty):
    row = audit.join_audit(spark, empty).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0, 0, 0, None, None, None, 0, 0)]


def test_join_audit_with_repeated_intent(spark, golden_repeated_intent):
    (row,) = audit.join_audit(spark, golden_repeated_intent).collect()
    assert tuple(row) == (8, 10, 9, 8, 2, 1, 13, 61.54, 15.38, 7.69, 9, 5)


def test_join_cardinality(spark, golden, golden_repeated_intent):
    (r,) = audit.join_cardinality(spark, golden).collect()
    assert r.cardinality == "N:1"
    assert (r.inner_join_size, r.left_join_size, r.right_join_size, r.full_join_size) == (5, 9, 6, 10)
    assert (r.left_null_rows, r.right_null_rows, r.matched_keys) == (2, 0, 3)
    (r2,) = audit.join_cardinality(spark, golden_repeated_intent).collect()
    assert r2.cardinality == "N:M"


def test_row_classes_count_like_the_audit(spark, golden):
    rows = audit.join_row_classes(spark, golden).collect()
    classes = [r.record_type for r in rows]
    assert len(rows) == 10
    assert classes.count("matched") == 5 and classes.count("charges_only") == 2
    assert classes.count("pi_only") == 1 and classes.count(None) == 2


def test_fanout_details_order_and_nesting(spark, golden):
    rows = fanout.fanout_details(spark, golden).collect()
    got = [(r.payment_intent_id, r.charge_count, [d.id for d in r.charge_details], r.pi_amount) for r in rows]
    assert got == [
        ("pi_2", 3, ["ch_2a", "ch_2b", "ch_2c"], 2000),
        (None, 2, ["ch_n1", "ch_n2"], None),
        ("pi_4", 2, ["ch_4b", "ch_4a"], None),
    ]


def test_fanout_with_repeated_intent(spark, golden_repeated_intent):
    assert fanout.fanout_details(spark, golden_repeated_intent).count() == 4


def test_unnest_inverts_nesting(spark, golden):
    flat = fanout.unnest_fanout_details(spark, golden).collect()
    nested = fanout.fanout_details(spark, golden).collect()
    assert len(flat) == sum(r.charge_count for r in nested)
    pi4 = sorted((r.position, r.charge_id) for r in flat if r.payment_intent_id == "pi_4")
    assert pi4 == [(1, "ch_4b"), (2, "ch_4a")]


def test_fanout_order_on_real_tables(spark, sf001):
    rows = fanout.fanout_details(spark, sf001).select("payment_intent_id", "charge_count", "charge_details").collect()
    keys = [(-r.charge_count, r.payment_intent_id is not None, r.payment_intent_id or "") for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        elems = [(d.created, d.id) for d in r.charge_details]
        assert elems == sorted(elems) and len(elems) == r.charge_count


def test_schema_mismatch_fails_before_writing(spark, tmp_path):
    from pyspark.sql import functions as F

    from joinlens.sources.ingest import ingest_tables
    from joinlens.sources.tables import SchemaMismatch

    folder = write_tables(spark, str(tmp_path / "src"), GOLDEN)
    broken = spark.read.parquet(os.path.join(folder, "refund.parquet")).withColumn("amount", F.col("amount").cast("string"))
    broken.write.mode("overwrite").parquet(str(tmp_path / "src2" / "refund.parquet"))
    for t in GOLDEN:
        if t != "refund":
            spark.read.parquet(os.path.join(folder, f"{t}.parquet")).write.parquet(str(tmp_path / "src2" / f"{t}.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest_tables(spark, str(tmp_path / "src2"), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")
