"""Hand-worked cases of payment results, cohorts and fan-out in pieces; all rows are made up."""

import datetime as dt

from joinlens.plans.fanout.queries import fanout_details, fanout_details_in_pieces
from joinlens.plans.reports.payments import customer_cohort_retention, payment_net_results
from joinlens.sources.schemas import SCHEMAS
from tests.fixtures import GOLDEN, ts, write_tables


def test_net_results(spark, tmp_path):
    golden = write_tables(spark, str(tmp_path), GOLDEN)
    got = {r.payment_intent_id: (r.refund_amount, r.fee, r.net, r.ledger_rows) for r in payment_net_results(spark, golden).collect()}
    assert got == {"pi_1": (0, 857, 8497, 4), "pi_6": (0, 0, 0, 2)}


def test_cohorts(spark, tmp_path):
    paid = [("a", "2024-10-03"), ("a", "2024-10-09"), ("a", "2024-12-01"), ("b", "2024-10-31 23:59:59"), ("c", "2024-11-01"), (None, "2025-03-01")]
    rows = [{"id": f"ch_{i}", "customer": c, "created": ts(t), "status": "succeeded", "synced_at": ts(t)} for i, (c, t) in enumerate(paid)]
    names = SCHEMAS["charge"].fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["charge"]).write.parquet(f"{tmp_path}/charge")
    october, november = dt.date(2024, 10, 1), dt.date(2024, 11, 1)
    assert sorted(map(tuple, customer_cohort_retention(spark, str(tmp_path)).collect())) == [
        (october, 0, 2, 2, 100.0), (october, 1, 2, 0, 0.0), (october, 2, 2, 1, 50.0), (november, 0, 1, 1, 100.0), (november, 1, 1, 0, 0.0),
    ]


def test_pieces_hold_the_same_rows(spark, sf001):
    whole = {r.payment_intent_id: [d.id for d in r.charge_details] for r in fanout_details(spark, sf001).collect()}
    pieces = {}
    for r in sorted(fanout_details_in_pieces(spark, sf001, piece_rows=10).collect(), key=lambda r: r.piece):
        assert len(r.charge_details) == 10 or r.charge_count == r.piece * 10 - 10 + len(r.charge_details)
        pieces.setdefault(r.payment_intent_id, []).extend(d.id for d in r.charge_details)
    assert pieces == whole
