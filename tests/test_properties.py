"""Operators against brute-force versions on small rows built here (odd rows included)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from joinlens.operators.audit import join_audit, join_cardinality, join_row_classes, replicate_rows
from joinlens.operators.graph import connected_components
from joinlens.operators.latest import current_state, latest_per_key
from joinlens.operators.sketches import heavy_hitters

KEYS = st.lists(st.sampled_from(["a", "b", "c", "A", " a", None]), max_size=12)


def _brute_sizes(left, right):
    inner = sum(1 for x in left for y in right if x is not None and x == y)
    left_size = inner + sum(1 for x in left if x is None or x not in right)
    right_size = inner + sum(1 for y in right if y is None or y not in left)
    return inner, left_size, right_size, left_size + right_size - inner


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=KEYS, right=KEYS)
def test_join_sizes_equal_brute_force(spark, left, right):
    l = spark.createDataFrame([(k,) for k in left], "k string")
    r = spark.createDataFrame([(k,) for k in right], "k string")
    (card,) = join_cardinality(l, r, "k", "k").collect()
    assert (card.inner_join_size, card.left_join_size, card.right_join_size, card.full_join_size) == _brute_sizes(left, right)
    (aud,) = join_audit(l, r, "k", "k", "l", "r").collect()
    classes = Counter(row.record_type for row in join_row_classes(l, r, "k", "k", "lk", "rk", "l_only", "r_only").collect())
    assert aud.matched_records == classes["matched"] == card.inner_join_size
    assert aud.l_only_records == classes["l_only"] and aud.r_only_records == classes["r_only"]
    assert aud.total_rows_considered == sum(classes.values()) == card.full_join_size
    assert aud.total_l_rows == len(left) and aud.total_r_rows == len(right)


def test_replicate_rows_spreads_chunks_exactly(spark):
    df = spark.createDataFrame([("hot", 23), ("cold", 1), ("zero", 0)], "k string, n long")
    out = Counter(r.k for r in replicate_rows(df, "n", chunk_rows=5).collect())
    assert out == Counter({"hot": 23, "cold": 1})


def test_latest_per_key_breaks_ties_by_id_then_version(spark):
    rows = [
        ("k1", "2024-01-01", "b", "2024-02-01", "x"),
        ("k1", "2024-01-01", "a", "2024-03-01", "y"),
        ("k1", "2023-12-31", "z", "2024-04-01", "z"),
        (None, "2024-01-01", "n", "2024-01-01", "null-key"),
    ]
    df = spark.createDataFrame(rows, "k string, created string, id string, synced_at string, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["created", "id", "synced_at"]).collect()}
    assert got == {"k1": "x", None: "null-key"}


def test_current_state_ignores_late_older_versions(spark):
    rows = [("c1", 3, "new"), ("c1", 1, "old"), ("c1", 3, "new"), ("c2", 5, "only")]
    df = spark.createDataFrame(rows, "id string, synced_at long, status string")
    assert sorted(tuple(r) for r in current_state(df).collect()) == [("c1", 3, "new"), ("c2", 5, "only")]


def test_heavy_hitters_find_hot_keys_within_bound(spark):
    rng = random.Random(1)
    # Made-up keys: one hot key with 30% of rows, one with 2%, many rare ones, and NULLs.
    keys = ["hot"] * 3000 + ["warm"] * 200 + [None] * 500 + [f"k{rng.randrange(3000)}" for _ in range(6300)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    counters = 50
    got = {r.key: r.estimate for r in heavy_hitters(df, "k", 0.01, counters=counters).collect()}
    truth = Counter(keys)
    n = len(keys)
    assert {"hot", "warm"} <= set(got)
    for k, est in got.items():
        assert truth[k] - n / (counters + 1) <= est <= truth[k]


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "c"), ("x", None)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    comps = {r.component for r in connected_components(df).collect()}
    assert comps == {"n000"}


def test_connected_components_keep_size_estimates_small(spark, capsys):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    found = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    capsys.readouterr()
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([\d.]+(?:E\+\d+)?) ?(\w+)", capsys.readouterr().out)
    # Spark writes sizes beyond its units as powers of ten; a join of two small tables stays far below.
    assert sizes and all(unit in ("B", "KiB", "MiB", "GiB") and "E+" not in size for size, unit in sizes)


def test_connected_components_without_links(spark):
    edges = spark.createDataFrame([("a", None), (None, None)], "src string, dst string")
    assert connected_components(edges).collect() == []
    loops = spark.createDataFrame([("a", "a"), ("b", "b"), ("b", "b")], "src string, dst string")
    assert sorted(tuple(r) for r in connected_components(loops).collect()) == [("a", "a"), ("b", "b")]


def test_linked_groups_match_union_find(spark, sf001):
    from joinlens.plans.reports.queries import current, linked_payment_groups

    got = linked_payment_groups(spark, sf001).toPandas()
    intents = current(spark, sf001, "payment_intent", ["customer"]).toPandas()
    charges = current(spark, sf001, "charge", ["customer", "payment_intent_id"]).toPandas()
    edges = pd.concat(
        [intents[["id", "customer"]].rename(columns={"id": "pi"}), charges[["payment_intent_id", "customer"]].rename(columns={"payment_intent_id": "pi"})]
    ).dropna()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges.itertuples(index=False):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in list(parent)}
    sizes = Counter(want.values())
    assert len(got) == len(want)
    for row in got.itertuples(index=False):
        assert row.group_id == want[row.node_id]
        assert row.group_size == sizes[row.group_id]
        assert row.node_type == ("customer" if row.node_id.startswith("cus_") else "payment_intent")


def test_stratified_sample_is_reproducible_and_proportional(spark, sf001):
    from joinlens.plans.reports.queries import current, stratified_charge_sample

    a = stratified_charge_sample(spark, sf001).select("id").collect()
    b = stratified_charge_sample(spark, sf001).select("id").collect()
    assert a == b and len({r.id for r in a}) == len(a)
    sample = stratified_charge_sample(spark, sf001).groupBy("status").count().collect()
    strata = {r.status: r["count"] for r in current(spark, sf001, "charge").groupBy("status").count().collect()}
    kept = {r.status: r["count"] for r in sample}
    for status, n in strata.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    other = stratified_charge_sample(spark, sf001, seed=7).select("id").collect()
    assert other != a


def test_heavy_hitter_intents_report(spark, sf001, duck_sf001):
    from joinlens.plans.reports.queries import heavy_hitter_intents

    n, = duck_sf001.execute("SELECT count(*) FROM charge").fetchall()[0]
    truth = dict(duck_sf001.execute("SELECT payment_intent_id, count(*) FROM charge WHERE payment_intent_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.payment_intent_id: r.approx_rows for r in heavy_hitter_intents(spark, sf001).collect()}
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert truth[k] >= 0.005 * n and abs(est - truth[k]) <= 0.005 * n
