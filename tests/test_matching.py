"""Repaired keys, key discovery, one-to-one matching and growth of joins, against plain comparisons of all rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from joinlens.operators.keys import smallest_keys
from joinlens.operators.matching import best_pairs
from joinlens.operators.similar import nearest_texts
from joinlens.operators.skew import spread_left_join
from joinlens.plans.audit.growth import join_chain_growth, match_rate_changes, periods
from joinlens.plans.audit.repairs import composite_key_discovery, join_key_repairs
from joinlens.plans.common import sql_text
from joinlens.plans.reports.aftermath import time_to_dispute
from joinlens.plans.reports.matches import unlinked_charge_matches, versions_in_force
from tests.fixtures import GOLDEN, ts, write_tables
from tests.oracle import PAYMENT_TABLES, assert_same_rows, duckdb_views


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_nearest_texts_equal_comparing_all(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abé") for _ in range(n))
    texts, targets = ({word(rng.randrange(9)) for _ in range(120)} for _ in range(2))
    want = set()
    for t in texts:
        near = {x: edits(t, x) for x in targets}
        want |= {(t, x, d) for x, d in near.items() if d == min(near.values()) and d <= 2}
    frames = [spark.createDataFrame([(x,) for x in [*words, None]], "x string") for words in (texts, targets)]
    assert {tuple(r) for r in nearest_texts(*frames).collect()} == want


REPORTS = [
    ("audit", join_key_repairs), ("audit", join_chain_growth), ("reports", versions_in_force), ("reports", time_to_dispute),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(("package", "report"), REPORTS, ids=[r.__name__ for _, r in REPORTS])
def test_reports_match_sql(spark, request, tables, package, report):
    folder = request.getfixturevalue(tables)
    duck = duckdb_views(folder, (*PAYMENT_TABLES, "till_charge"))
    assert_same_rows(report(spark, folder), duck, sql_text(f"joinlens.plans.{package}", report.__name__))


def test_keys_equal_trying_every_set(spark, odd):
    duck = duckdb_views(odd)
    got = {(r.table_name, r.key_columns): r.null_rows for r in composite_key_discovery(spark, odd).collect()}
    want = {}
    for table in PAYMENT_TABLES:
        duck.execute(f"CREATE TABLE {table}_rows AS SELECT DISTINCT * FROM {table}")
        columns = sorted(c[0] for c in duck.execute(f"SELECT * FROM {table}_rows LIMIT 0").description)
        for size in (1, 2, 3):
            for s in itertools.combinations(columns, size):
                if any(set(k.split(",")) <= set(s) for t, k in want if t == table):
                    continue
                names = ", ".join(s)
                nulls = " OR ".join(f"{c} IS NULL" for c in s)
                if not duck.execute(f"SELECT 1 FROM {table}_rows GROUP BY {names} HAVING count(*) > 1 LIMIT 1").fetchone():
                    want[table, ",".join(s)] = duck.execute(f"SELECT count(*) FILTER ({nulls}) FROM {table}_rows").fetchone()[0]
    assert got == want


def test_keys_of_small_tables(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, "y", 2), (2, "x", 2), (2, "x", 2), (3, None, None)], "a int, `b.c` string, d int")
    assert smallest_keys(rows) == [(("a", "b.c"), 1), (("a", "d"), 2), (("b.c", "d"), 2)]
    assert smallest_keys(rows.limit(0)) == [(("a",), 0), (("b.c",), 0), (("d",), 0)]


def greedy(pairs):
    """The best-ranked pair first, then the next one whose ids are both unused."""
    left, right, out = set(), set(), set()
    for *rank, a, b in sorted(pairs):
        if a not in left and b not in right:
            left.add(a), right.add(b), out.add((a, b))
    return out


def test_no_two_rows_prefer_each_other(spark):
    rng = random.Random(8)
    pairs = {(rng.randrange(6), f"l{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(900)}
    chosen = best_pairs(spark.createDataFrame(list(pairs), "cost int, a string, b string"), "a", "b", ["cost"])
    assert {(r.a, r.b) for r in chosen.collect()} == greedy(pairs)
    assert best_pairs(spark.createDataFrame([], "cost int, a string, b string"), "a", "b", ["cost"]).count() == 0


def test_unlinked_charges_match_comparing_all(spark, tmp_path):
    rng = random.Random(9)
    at = lambda: ts("2025-01-01") + dt.timedelta(minutes=rng.randrange(14 * 1440))
    side = lambda name, n, **more: [
        dict(id=f"{name}_{i:03}", amount=rng.choice((0, 1, 99, 100, 5000, 5001, 5050, 5051)), currency=rng.choice(("usd", " USD", "eur")),
             customer=rng.choice(("a", "b", None)), created=at(), synced_at=ts("2025-03-01"), **more)
        for i in range(n)
    ]
    charges, intents = side("ch", 150, status="succeeded"), side("pi", 150, status="canceled")
    used = dict(charges[0], id="ch_x", payment_intent_id="pi_000")
    older = dict(charges[1], status="pending", amount=7, synced_at=ts("2025-02-01"))
    folder = write_tables(spark, str(tmp_path), {"charge": [*charges, used, older], "payment_intent": intents})
    pairs = []
    for c, p in itertools.product(charges, intents[1:]):
        apart, off = c["created"] - p["created"], abs(c["amount"] - p["amount"])
        if (
            c["currency"].strip().lower() == p["currency"].strip().lower() and (c["customer"] == p["customer"] or None in (c["customer"], p["customer"]))
            and dt.timedelta() <= apart <= dt.timedelta(days=7) and 100 * off <= p["amount"]
        ):
            pairs.append((off, apart, c["id"], p["id"]))
    got = unlinked_charge_matches(spark, folder).collect()
    assert len(got) > 40 and {(r.charge_id, r.payment_intent_id) for r in got} == greedy(pairs)
    by_id = {r["id"]: r for r in charges + intents}
    assert all(r.amount_difference == by_id[r.charge_id]["amount"] - by_id[r.payment_intent_id]["amount"] for r in got)
    assert all(r.seconds_apart == (by_id[r.charge_id]["created"] - by_id[r.payment_intent_id]["created"]).total_seconds() for r in got)


def test_hot_keys_are_spread(spark):
    large = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(3000)] + [(None, -1)], "key string, i int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, v int")
    got = Counter(tuple(r) for r in spread_left_join(large, small, "key").collect() if r.v or r.i < 0)
    assert got == Counter([*(("hot", i, v) for i in range(3000) if i % 3 for v in (1, 2)), ("k3", 3, 3), (None, -1, None)])


def test_chain_of_hand_made_rows(spark, tmp_path):
    rows = join_chain_growth(spark, write_tables(spark, str(tmp_path), GOLDEN)).orderBy("step").collect()
    assert [(r.joined_rows, r.heaviest_intent_id, r.heaviest_rows) for r in rows] == [
        (5, "pi_1", 1), (7, "pi_2", 3), (9, "pi_2", 3), (11, "pi_1", 4), (12, "pi_1", 4),
    ]


def plain_periods(count, matched, cost):
    """The least total over every way to cut the days."""
    best = None
    for cuts in itertools.product((0, 1), repeat=len(count) - 1):
        starts = [0, *(i + 1 for i, c in enumerate(cuts) if c)]
        total = 0
        for a, b in zip(starts, [*starts[1:], len(count)]):
            share = sum(matched[a:b]) / sum(count[a:b])
            total += cost + sum(n * (m / n - share) ** 2 for n, m in zip(count[a:b], matched[a:b]))
        if best is None or (round(total, 9), len(starts)) < best[:2]:
            best = (round(total, 9), len(starts), starts)
    return best[2]


def test_periods_equal_trying_all_cuts():
    rng = random.Random(5)
    for _ in range(30):
        count = [rng.randrange(1, 60) for _ in range(9)]
        matched = [min(n, round(n * (0.9 if i < 5 else rng.choice((0.3, 0.9))))) for i, n in enumerate(count)]
        assert periods(count, matched, 2.0) == plain_periods(count, matched, 2.0)


def test_a_planted_change_is_found_on_its_day(spark, tmp_path):
    days = [ts("2025-01-01") + dt.timedelta(days=i) for i in range(60)]
    row = lambda i, k, key: dict(id=f"x{i}_{k}", payment_intent_id=key, created=days[i], synced_at=days[i])
    tills = [row(i, k, "pi_1" if k % 10 or i < 40 else "gone") for i in range(60) for k in range(100)]
    tills = [dict(r, payment_intent_id="gone") if r["created"] >= days[40] and int(r["id"].split("_")[1]) % 2 else r for r in tills]
    charges = [row(i, k, "pi_1" if k else None) for i in range(60) for k in range(4)]
    folder = write_tables(spark, str(tmp_path), {"payment_intent": [dict(id="pi_1")], "charge": charges, "till_charge": tills})
    got = sorted((r.table_name, r.first_day, r.row_count, r.matched_share) for r in match_rate_changes(spark, folder).collect())
    assert got == [("charge", days[0].date(), 240, 0.75), ("till_charge", days[0].date(), 4000, 1.0), ("till_charge", days[40].date(), 2000, 0.4)]
