"""Coverage of the overview, payment histories, join keys and published tables; small rows are made up."""

import pytest
from pyspark.sql import functions as F

from joinlens.functions.lists import strict_string_list
from joinlens.plans.audit.discovery import join_key_discovery
from joinlens.plans.common import sql_text
from joinlens.plans.overview.coverage import overview_coverage
from joinlens.plans.reports.timeline import payment_timeline, placed, placed_by_hour
from joinlens.sources.catalog import publish_catalog_tables
from joinlens.sources.schemas import PAYMENT_TABLES
from joinlens.sources.tables import read_table
from tests.fixtures import GOLDEN, ts, write_tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_coverage_matches_sql(spark, request, tables):
    folder, duck = request.getfixturevalue(tables), request.getfixturevalue(f"duck_{tables}")
    got = overview_coverage(spark, folder)
    assert_same_rows(got, duck, sql_text("joinlens.plans.overview", "overview_coverage"))
    counted = {r.table_name: r.n for r in got.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert counted == {t: read_table(spark, folder, t).count() for t in PAYMENT_TABLES}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_timeline_matches_sql(spark, request, tables):
    folder, duck = request.getfixturevalue(tables), request.getfixturevalue(f"duck_{tables}")
    assert_same_rows(payment_timeline(spark, folder), duck, sql_text("joinlens.plans.reports", "payment_timeline"))


@pytest.mark.parametrize("hot_share", [1e-9, 2])
def test_timeline_is_the_same_with_all_payments_cut_by_hour_or_none(spark, odd, duck_odd, hot_share):
    assert_same_rows(payment_timeline(spark, odd, hot_share), duck_odd, sql_text("joinlens.plans.reports", "payment_timeline"))


def made_up_history(spark):
    rows = [("pi_1", i % 5, f"e{i:02d}", ts(f"2025-01-01 0{i // 6}:{i % 6}0:00"), ["eur", "usd", None][i % 7 % 3], None if i % 4 == 0 else i) for i in range(36)]
    rows += [("pi_1", 2, "no time", None, "eur", 1000), ("pi_2", 2, "net unknown", ts("2025-01-01"), "eur", None), ("pi_2", 2, "net", ts("2025-01-01 00:00:01"), "eur", 5), (None, 0, "no payment", ts("2025-01-01"), "eur", 0)]
    rows += [("pi_2", 2, "unknown later", ts("2025-01-02"), "eur", None)]
    history = spark.createDataFrame(rows, "intent string, place int, id string, created timestamp, money string, net long")
    return history.withColumn("hour", F.floor(F.unix_seconds("created") / 3600))


def test_odd_events_take_the_same_places_in_one_task_and_by_hour(spark):
    history = made_up_history(spark)
    whole, by_hour = ({r.id: (r.intent, r.event_number, r.running_net) for r in way(history).collect()} for way in (placed, placed_by_hour))
    assert whole == by_hour
    assert whole["net unknown"] == ("pi_2", 1, None) and whole["net"] == ("pi_2", 2, 5) and whole["unknown later"] == ("pi_2", 3, None)
    assert whole["e00"][1] == 2, "an event without a time comes first"
    assert not {"no time", "no payment"} & set(whole)


def test_events_of_ordinary_payments_are_shuffled_once(spark):
    plan = placed(made_up_history(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_fates_of_charges(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), GOLDEN)
    got = {(r.table_name, r.fate): r.row_count for r in overview_coverage(spark, folder).groupBy("table_name", "fate").agg(F.sum("row_count").alias("row_count")).collect()}
    assert {fate: n for (table, fate), n in got.items() if table == "charge"} == {
        "no_intent_id": 2, "not_latest": 3, "intent_missing": 1, "shown": 4,
    }
    assert {fate: n for (table, fate), n in got.items() if table == "balance_transaction"} == {
        "before_start": 1, "type_excluded": 3, "charge_not_shown": 1, "shown": 4,
    }


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_join_keys_match_pairwise_joins(spark, request, tables):
    folder, duck = request.getfixturevalue(tables), request.getfixturevalue(f"duck_{tables}")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in join_key_discovery(spark, folder).collect()}
    texts = [(t, c) for t in PAYMENT_TABLES for c, kind in read_table(spark, folder, t).dtypes if kind == "string"]
    want = {}
    for a, x in texts:
        for b, y in texts:
            if a != b:
                shared, from_max, to_max, joined = duck.execute(
                    f"SELECT count(*), max(p.n), max(q.n), sum(p.n * q.n) FROM (SELECT {x} v, count(*) n FROM {a} GROUP BY 1) p "
                    f"JOIN (SELECT {y} v, count(*) n FROM {b} GROUP BY 1) q USING (v)"
                ).fetchone()
                if shared:
                    sizes = [duck.execute(f"SELECT count(DISTINCT {c}) FROM {t}").fetchone()[0] for t, c in ((a, x), (b, y))]
                    want[a, x, b, y] = (*sizes, shared, pytest.approx(shared / sizes[0] * 100, abs=0.00501), from_max, to_max, joined)
    assert found == want


def test_only_arrays_of_strings_are_lists(spark):
    cases = {
        '["card", "link", "card"]': ["card", "link", "card"], " [ ] ": [], '["a\\"\\u00e9, b"]': ['a"é, b'],
        "[1]": None, '["a", null]': None, '[["a"]]': None, '{"a": 1}': None, '"card"': None, "['a']": None, '["a"] x': None, '["a",]': None, "": None,
        '["' + "x" * 100_000 + '"]': ["x" * 100_000], "[" + ",".join(['"x"'] * 50_000) + "]": ["x"] * 50_000,
    }
    rows = spark.createDataFrame([(text,) for text in [*cases, None]], "m string")
    got = {r.m: r.methods for r in rows.select("m", strict_string_list(rows, "m").alias("methods")).collect()}
    assert got == {**cases, None: None}
