"""Outcome models, fee anomalies, forecast and segments: contracts on the tables, exact cases on built rows."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from joinlens.operators.holdout import holdout_cutoff, with_holdout
from joinlens.plans.models import classifiers, fees, forecast


def test_holdout_meets_share_and_ignores_labels(spark):
    keys = [f"k{i}" for i in range(37)] + [None]
    a = spark.createDataFrame([(k, i % 2) for i, k in enumerate(keys)], "k string, label int")
    b = spark.createDataFrame([(k, 1 - i % 2) for i, k in enumerate(keys)], "k string, label int")
    held_a = {r.k for r in with_holdout(a, "k", 0.25).where("held_out").collect()}
    held_b = {r.k for r in with_holdout(b, "k", 0.25).where("held_out").collect()}
    assert held_a == held_b
    assert len(held_a) >= math.ceil(0.25 * len(keys))
    assert len(held_a) < len(keys)
    empty = spark.createDataFrame([], "k string")
    assert holdout_cutoff(empty, "k", 0.25) == -1
    with pytest.raises(ValueError):
        with_holdout(a, "k", 1.5)


def _current(table):
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1)"


def test_charge_failure_model_meets_its_quality_bar(spark, sf001, duck_sf001):
    scored = classifiers.scored_charges(spark, sf001).cache()
    out = classifiers.charge_failure_model(spark, sf001)
    assert out.dtypes == [("charge_id", "string"), ("failure_probability", "double"), ("in_training", "boolean")]
    want = duck_sf001.execute(
        f"SELECT count(*), count(*) FILTER (WHERE status = 'failed') FROM {_current('charge')} "
        "WHERE status IN ('succeeded', 'failed')"
    ).fetchone()
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("charge_id").alias("ids"),
        F.sum(F.col("label")).alias("failed"),
        F.sum(F.when(~F.col("in_training"), 1).otherwise(0)).alias("held"),
        F.sum(F.when(~F.col("in_training") & (F.col("label") == 1), 1).otherwise(0)).alias("held_failed"),
        F.min("failure_probability").alias("lo"),
        F.max("failure_probability").alias("hi"),
    ).first()
    assert (stats.n, stats.ids, int(stats.failed)) == (want[0], want[0], want[1])
    assert stats.held >= 0.2 * stats.n
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert stats.held_failed >= 500 and stats.held - stats.held_failed >= 500
    assert classifiers.held_out_auc(scored, "failure_probability") >= 0.60
    scored.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dispute_outcome_model_scores_every_open_or_closed_dispute(spark, scale):
    import os

    from tests.oracle import duckdb_views

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    duck = duckdb_views(folder)
    want = duck.execute(
        f"SELECT id, status IN ('won', 'lost') FROM {_current('dispute')} "
        "WHERE status IS NULL OR status <> 'warning_closed'"
    ).fetchall()
    duck.close()
    rows = classifiers.dispute_outcome_model(spark, folder).collect()
    assert sorted(r.dispute_id for r in rows) == sorted(r[0] for r in want)
    labelled = {r[0] for r in want if r[1]}
    assert all(0.0 <= r.lost_probability <= 1.0 for r in rows)
    assert all(r.dispute_id in labelled for r in rows if r.in_training)
    held = [r for r in rows if r.dispute_id in labelled and not r.in_training]
    assert len(held) >= 0.2 * len(labelled)


def test_fee_anomalies_flag_exactly_the_planted_rows(spark):
    rng = random.Random(5)
    rows = []
    # Made-up ledger rows: card fees of 2.9% plus 30, refunds without fee, flat dispute fees.
    for i in range(200):
        amount = rng.randint(100, 500_000)
        rows.append((f"t{i}", f"ch_{i}", "charge", "usd", amount, round(amount * 0.029 + 30)))
    for i in range(40):
        amount = -rng.randint(100, 50_000)
        rows.append((f"r{i}", f"re_{i}", "refund", " USD", amount, 0))
    for i in range(30):
        rows.append((f"d{i}", f"du_{i}", "adjustment", "eur", -rng.randint(500, 9000), 1500))
    planted = {
        ("x1", "ch_x1", "charge", "usd", 10_000, 0),
        ("x2", "ch_x2", "charge", "usd", 120_000, 17_430),
        ("x3", "re_x3", "refund", "usd", -2_000, 300),
        ("x4", "du_x4", "adjustment", "eur", -4_000, 15_000),
    }
    odd = [
        ("n1", "ch_n1", "charge", "usd", 5_000, None),
        ("n2", "ch_n2", None, "usd", 5_000, 175),
        ("n3", "ch_n3", "charge", None, None, 30),
        ("z1", "ch_z1", "charge", "usd", 0, 30),
    ]
    df = spark.createDataFrame(rows + sorted(planted) + odd, "id string, source string, type string, currency string, amount long, fee long")
    out = fees.flag_fee_anomalies(df).collect()
    assert len(out) == len(rows) + len(planted) + len(odd)
    assert {r.id for r in out if r.is_anomaly} == {p[0] for p in planted}
    by_id = {r.id: r for r in out}
    assert by_id["n1"].fee_deviation is None and by_id["n1"].is_anomaly is False
    assert abs(by_id["x1"].expected_fee - 320) <= 2


def test_forecast_repeats_a_weekly_pattern_exactly(spark):
    start = date(2025, 1, 6)
    weekly = [100.0, 200.0, 300.0, 400.0, 500.0, 0.0, 50.0]
    data = [("eur", start + timedelta(days=d), weekly[d % 7], 1.0) for d in range(84) if weekly[d % 7] > 0]
    data.append(("jpy", start + timedelta(days=80), 700.0, 1.0))
    daily = spark.createDataFrame(data, "currency string, day date, amount double, charges double")
    last = start + timedelta(days=83)
    series = forecast.filled_series(daily, last)
    assert series.where("currency = 'eur'").count() == 84
    out = {
        (r.currency, r.forecast_date): r.forecast_amount
        for r in forecast.seasonal_forecast(series, last, 14).collect()
    }
    for d in range(84, 98):
        assert out[("eur", start + timedelta(days=d))] == pytest.approx(weekly[d % 7])
    assert len(out) == 28
    wape = {r.currency: r.backtest_wape for r in forecast.backtest_wape(series, last, 14).collect()}
    assert wape["eur"] == pytest.approx(0.0, abs=1e-9)


def test_daily_volume_forecast_covers_every_currency_and_day(spark, sf001, duck_sf001):
    out = forecast.daily_volume_forecast(spark, sf001).collect()
    currencies = {
        r[0]
        for r in duck_sf001.execute(
            f"SELECT DISTINCT lower(trim(currency)) FROM {_current('charge')} WHERE status = 'succeeded'"
        ).fetchall()
    }
    assert {r.currency for r in out} == currencies
    assert len(out) == 28 * len(currencies)
    assert all(r.forecast_amount >= 0 and 1 <= r.horizon_day <= 28 for r in out)
