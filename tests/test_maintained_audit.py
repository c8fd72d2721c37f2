"""The maintained join audit against the whole audit over the rows synced by the end of each month."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from joinlens.operators.audit import join_audit
from joinlens.plans.audit import queries as audit
from joinlens.streaming.audits import join_audit_maintained


def deliver(source, folder, parts, which):
    for table in ("charge", "payment_intent"):
        rows = pq.read_table(f"{source}/{table}.parquet")
        chunks = np.array_split(np.random.default_rng(1).permutation(rows.num_rows), parts)
        os.makedirs(f"{folder}/{table}", exist_ok=True)
        for i in which:
            pq.write_table(rows.take(chunks[i]), f"{folder}/{table}/part-{i}.parquet")


def test_history_equals_whole_audits_however_rows_arrive(spark, odd, tmp_path):
    deliver(odd, tmp_path, 3, [0])
    first = join_audit_maintained(spark, str(tmp_path)).collect()
    deliver(odd, tmp_path, 3, [1, 2])
    got = {r.month: tuple(r)[1:] for r in join_audit_maintained(spark, str(tmp_path), max_files_per_trigger=1).collect()}
    assert first and got == {r.month: tuple(r)[1:] for r in join_audit_maintained(spark, str(tmp_path)).collect()}
    assert got == {r.month: tuple(r)[1:] for r in join_audit_maintained(spark, odd).collect()}
    charges, intents = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("charge", "payment_intent"))
    synced = charges.select("synced_at").union(intents.select("synced_at")).select(F.date_format("synced_at", "yyyy-MM").alias("m")).distinct()
    assert set(got) == {r.m for r in synced.collect()}
    for month in sorted(got)[::4]:
        year, number = map(int, month.split("-"))
        end = dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc)
        sides = [t.where((F.col("synced_at") < end) & audit.in_window("created", audit.AUDIT_START, audit.AUDIT_END)) for t in (charges, intents)]
        assert got[month] == tuple(join_audit(*sides, "payment_intent_id", "id", "charges", "pi").first())
    assert got[max(got)] == tuple(audit.join_audit(spark, odd).first())
