"""Audits, fan-out and charge activity worked out by hand on made-up rows; each number follows from the fixture by counting."""

import copy

import pytest

from joinlens.plans.audit import queries as audit
from joinlens.plans.fanout import queries as fanout
from joinlens.streaming.jobs import payment_overview_stream
from tests.fixtures import GOLDEN, ts, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = copy.deepcopy(GOLDEN)
    intents = {"re_1": "pi_1", "re_2": "pi_1", "re_3": "pi_gone"}
    for r in tables["refund"]:
        r["payment_intent_id"] = intents[r["id"]]
    booked = {"ch_1": "txn_9", "ch_2c": "txn_20", "ch_6": "txn_60", "ch_4a": "txn_13"}
    for c in tables["charge"]:
        c["balance_transaction_id"] = booked.get(c["id"])
    tables["refund"] += [
        dict(id="re_0", charge_id="ch_2a", created=ts("2024-10-03"), amount=5, status="failed"),
        dict(id="re_n2", charge_id=None, created=ts("2024-10-04"), amount=6, status="pending"),
        dict(id="re_n1", charge_id=None, created=ts("2024-10-05"), amount=7, status="pending"),
    ]
    # The charge ch_5 lies just outside the audit window, and ch_gone was never replicated.
    tables["dispute"] += [
        dict(id="dp_3", charge_id="ch_gone", created=ts("2024-12-01"), amount=1, status="won"),
        dict(id="dp_6", charge_id="ch_5", created=ts("2024-12-03"), amount=2, status="lost"),
        dict(id="dp_4", charge_id="ch_5", created=ts("2024-12-02"), amount=3, status="won"),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), tables)


# Inner, left and right join, matched, left only, right only, all rows, three percentages, rows of both tables.
AUDITS = {
    audit.join_audit_refund_charge: (4, 4, 11, 4, 0, 7, 13, 30.77, 0.0, 53.85, 6, 9),
    audit.join_audit_refund_intent: (2, 3, 5, 2, 1, 3, 9, 22.22, 11.11, 33.33, 6, 4),
    audit.join_audit_dispute_charge: (2, 5, 10, 2, 3, 8, 13, 15.38, 23.08, 61.54, 5, 9),
    audit.join_audit_ledger_charge: (7, 8, 13, 7, 1, 6, 14, 50.0, 7.14, 42.86, 8, 9),
    audit.join_audit_charge_ledger_id: (3, 4, 8, 3, 1, 5, 14, 21.43, 7.14, 35.71, 9, 8),
}


@pytest.mark.parametrize("report", AUDITS, ids=[r.__name__ for r in AUDITS])
def test_audits(spark, folder, report):
    assert [tuple(r) for r in report(spark, folder).collect()] == [AUDITS[report]]


def test_audit_by_month(spark, folder):
    nothing = (0, 0, 0, 0, 0, 0, 0, None, None, None, 0, 0)
    assert [tuple(r) for r in audit.join_audit_by_month(spark, folder).collect()] == [
        ("2024-09", 1, 3, 1, 1, 2, 0, 3, 33.33, 66.67, 0.0, 3, 1),
        ("2024-10", 3, 3, 3, 3, 0, 0, 5, 60.0, 0.0, 0.0, 5, 1),
        ("2024-11", 0, 0, 1, 0, 0, 1, 1, 0.0, 0.0, 100.0, 0, 1),
        ("2024-12", 1, 1, 1, 1, 0, 0, 1, 100.0, 0.0, 0.0, 1, 1),
        *((f"2025-{m:02}", *nothing) for m in range(1, 5)),
    ]


FANOUTS = {
    fanout.refund_fanout_details: [
        (None, 2, ["re_n2", "re_n1"], None), ("ch_1", 2, ["re_1", "re_2"], 1000), ("ch_2a", 2, ["re_0", "re_3"], 2000),
    ],
    fanout.dispute_fanout_details: [("ch_2c", 2, ["dp_1", "dp_2"], 2000), ("ch_5", 2, ["dp_4", "dp_6"], None)],
    fanout.ledger_fanout_details: [("ch_1", 4, ["txn_9", "txn_10", "txn_11", "txn_12"], 1000), ("ch_6", 2, ["txn_60", "txn_61"], 6000)],
}


@pytest.mark.parametrize("report", FANOUTS, ids=[r.__name__ for r in FANOUTS])
def test_fanouts_in_order(spark, folder, report):
    rows = report(spark, folder).collect()
    assert [(key, n, [d.id for d in details], amount) for key, n, details, _, amount, *_ in rows] == FANOUTS[report]


def test_overview_from_streams(spark, tmp_path):
    tables = {name: [dict(r, synced_at=r["created"]) for r in rows] for name, rows in GOLDEN.items()}
    tables["charge"].append(dict(tables["charge"][0], status="failed", synced_at=ts("2025-06-01")))
    source = write_tables(spark, str(tmp_path), tables)
    rows = {r.payment_intent_id: (r.charge_id, r.charge_status, r.refund_id, r.dispute_id, r.net) for r in payment_overview_stream(spark, source).collect()}
    assert rows == {
        "pi_1": ("ch_1", "failed", "re_2", None, 970), "pi_2": ("ch_2c", "failed", None, "dp_2", None), "pi_3": (None,) * 5,
        "pi_5": ("ch_5", "succeeded", None, None, None), "pi_6": ("ch_6", "failed", None, None, 5920),
    }
