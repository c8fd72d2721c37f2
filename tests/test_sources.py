"""Tables are found by path, by URI and by name; wrong places fail."""

import os

import pytest
from pyspark.errors import AnalysisException
from joinlens.operators.graph import connected_components
from joinlens.plans.audit.queries import join_audit
from joinlens.plans.reports.queries import payment_method_type_mix
from joinlens.sources.schemas import PAYMENT_TABLES
from joinlens.streaming.jobs import replica_upsert_stream
from joinlens.streaming.keyed import source_tag
from joinlens.streaming.sources import replica_stream


def test_streams_read_uris_and_both_layouts(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/charge.parquet").repartition(3).write.parquet(f"{tmp_path}/charge")
    want = replica_upsert_stream(spark, sf001).count()
    assert want > 0
    assert replica_upsert_stream(spark, f"file://{tmp_path}").count() == want
    assert replica_upsert_stream(spark, str(tmp_path)).count() == want
    with pytest.raises(AnalysisException):
        replica_stream(spark, str(tmp_path), "refund")


def test_state_of_a_source_does_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    tags = {source_tag("s3a://bucket/replica"), source_tag("s3a://bucket/replica/")}
    monkeypatch.chdir(tmp_path)
    assert tags == {source_tag("s3a://bucket/replica")}
    assert source_tag("file:///data/x") == source_tag("/data/x")


def test_tables_by_name(spark, sf001):
    for name in PAYMENT_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(name)
    assert join_audit(spark, "catalog:").collect() == join_audit(spark, sf001).collect()


def test_a_long_chain_is_one_group(spark):
    ids = [f"n{(i * 7919) % 4001}" for i in range(4001)]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src string, dst string")
    assert connected_components(chain).select("component").distinct().count() == 1
