"""Streaming jobs: their final tables equal the batch definitions, whatever the
file boundaries, the arrival order of versions, or restarts in between."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from joinlens.plans.common import sql_text
from joinlens.sources.tables import read_table
from joinlens.streaming import jobs
from tests.fixtures import ts
from tests.oracle import assert_same_rows, duckdb_views

STREAM_QUERIES = [
    "replica_upsert_stream",
    "charge_stream_dedupe",
    "hourly_charge_outcomes_stream",
    "failure_rate_sliding_stream",
    "charge_retry_sessions",
    "dispute_status_changes_stream",
    "payment_intent_status_changes_stream",
]


@pytest.mark.parametrize("name", ["replica_upsert_stream", "charge_stream_dedupe"])
def test_stream_result_matches_sql_on_odd_tables(spark, odd, duck_odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_odd, sql_text("joinlens.streaming", name), tol=1e-12)


def _deliver(src_folder: str, dest: str, table: str, parts: int, which: range, seed: int = 7) -> None:
    """Write rows of ``table`` as separate files in shuffled order (versions arrive out of order)."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(data.num_rows)
    chunks = np.array_split(order, parts)
    os.makedirs(os.path.join(dest, table), exist_ok=True)
    for i in which:
        pq.write_table(data.take(chunks[i]), os.path.join(dest, table, f"part-{i:03d}.parquet"))


def test_upsert_survives_restarts_and_out_of_order_versions(spark, sf001, duck_sf001, scratch_dir):
    src = os.path.join(scratch_dir, "replica")
    _deliver(sf001, src, "charge", parts=6, which=range(0, 3))
    first = jobs.replica_upsert_stream(spark, src, max_files_per_trigger=1).count()
    assert first > 0
    _deliver(sf001, src, "charge", parts=6, which=range(3, 6))
    df = jobs.replica_upsert_stream(spark, src, max_files_per_trigger=2)
    assert_same_rows(df, duck_sf001, sql_text("joinlens.streaming", "replica_upsert_stream"))
    again = jobs.replica_upsert_stream(spark, src)
    assert again.count() == df.count()


def test_dedupe_emits_each_version_once_across_restarts(spark, sf001, duck_sf001, scratch_dir):
    src = os.path.join(scratch_dir, "replica")
    _deliver(sf001, src, "charge", parts=4, which=range(0, 2), seed=3)
    jobs.charge_stream_dedupe(spark, src, max_files_per_trigger=1).count()
    _deliver(sf001, src, "charge", parts=4, which=range(2, 4), seed=3)
    df = jobs.charge_stream_dedupe(spark, src, max_files_per_trigger=1)
    assert_same_rows(df, duck_sf001, sql_text("joinlens.streaming", "charge_stream_dedupe"))


def test_late_rows_go_to_side_table(spark, sf001):
    jobs.hourly_charge_outcomes_stream(spark, sf001).count()
    late = jobs.late_charge_rows(spark, sf001)
    con = duckdb_views(sf001)
    want = con.execute(
        "SELECT count(*) FROM charge WHERE epoch_us(synced_at) - epoch_us(created) > 172800000000"
    ).fetchall()[0][0]
    assert late is not None and late.count() == want


def _brute_sessions(rows, gap_minutes=30):
    by_intent = {}
    for cid, intent, created, status in rows:
        if intent is not None:
            by_intent.setdefault(intent, []).append((created, cid, status))
    out = set()
    for intent, charges in by_intent.items():
        charges.sort()
        session = []
        for c in charges:
            if session and (c[0] - session[-1][0]).total_seconds() > gap_minutes * 60:
                out.add(_summary(intent, session))
                session = []
            session.append(c)
        out.add(_summary(intent, session))
    return out


def _summary(intent, session):
    failed = sum(1 for c in session if c[2] == "failed")
    return (intent, session[0][0], session[-1][0], len(session), failed, max(session)[2])


def test_retry_sessions_equal_brute_force_across_hours(spark):
    import random
    from datetime import datetime, timedelta

    rng = random.Random(3)
    base = datetime(2025, 1, 1)
    rows = []
    # Made-up attempts: a hot intent retrying every 10 to 29 minutes for days (one session over
    # many hours), gaps of exactly 30 minutes and just over, ties on created, and null intents.
    t = base
    for i in range(400):
        t += timedelta(minutes=rng.choice([10, 29, 30, 29, 31 if i % 50 == 0 else 12]))
        rows.append((f"ch_h{i:04d}", "pi_hot", t, rng.choice(["failed", "failed", "succeeded"])))
        if i % 37 == 0:
            rows.append((f"ch_h{i:04d}b", "pi_hot", t, "succeeded"))
    for j in range(60):
        start = base + timedelta(minutes=rng.randint(0, 20_000))
        for k in range(rng.randint(1, 5)):
            start += timedelta(minutes=rng.choice([0, 5, 30, 31, 90, 600]))
            rows.append((f"ch_{j}_{k}", f"pi_{j}", start, rng.choice(["failed", "succeeded", "pending"])))
    rows.append(("ch_none", None, base, "failed"))
    df = spark.createDataFrame(rows, "id string, payment_intent_id string, created timestamp, status string")
    got = {
        (r.payment_intent_id, r.session_start, r.session_end, r.attempts, r.failed_attempts, r.last_status)
        for r in jobs.retry_sessions(df).collect()
    }
    want = _brute_sessions(rows)
    assert got == want
    assert sum(1 for g in got if g[0] == "pi_hot") > 1


def test_retry_sessions_of_odd_rows(spark):
    # Made-up attempts: no time, no status, no id, a row given twice, times before 1970, and the end of a slot.
    rows = [
        ("ch_1", "pi_1", None, "failed"),
        ("ch_2", "pi_1", ts("2025-01-01 00:29:59"), "failed"),
        ("ch_2", "pi_1", ts("2025-01-01 00:29:59"), "failed"),
        (None, "pi_1", ts("2025-01-01 00:59:59"), "succeeded"),
        ("ch_3", "pi_1", ts("2025-01-01 00:59:59"), None),
        ("ch_4", "pi_1", ts("2025-01-01 01:30:00"), "failed"),
        ("ch_5", "pi_2", None, "failed"),
        ("ch_6", "pi_3", ts("1969-12-31 23:40:00"), "failed"),
        ("ch_7", "pi_3", ts("1970-01-01 00:10:00"), "pending"),
        ("ch_8", "pi_3", ts("1970-01-01 00:40:01"), "succeeded"),
    ]
    df = spark.createDataFrame(rows, "id string, payment_intent_id string, created timestamp, status string")
    at = lambda text: F.lit(text).cast("timestamp")
    got = jobs.retry_sessions(df).withColumn("minutes", F.timestamp_diff("MINUTE", at("1970-01-01 00:00:00"), "session_start"))
    assert {(r.payment_intent_id, r.minutes, r.attempts, r.failed_attempts, r.last_status) for r in got.collect()} == {
        ("pi_1", 28_928_189, 4, 2, None), ("pi_1", 28_928_250, 1, 1, "failed"),
        ("pi_3", -20, 2, 1, "pending"), ("pi_3", 40, 1, 0, "succeeded"),
    }


def test_retry_sessions_shuffle_sums_and_join_nothing(spark):
    df = spark.createDataFrame([], "id string, payment_intent_id string, created timestamp, status string")
    plan = jobs.retry_sessions(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


def test_current_charges_of_a_stream_can_be_read_in_part(spark, tmp_path):
    columns = ["id", "status", "synced_at"]
    assert jobs.current_from_stream(spark, str(tmp_path / "nothing"), "charge", columns).columns == columns
