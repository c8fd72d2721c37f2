"""Small made-up payment tables for hand-checked cases (ids, amounts and dates are invented)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from joinlens.sources.schemas import SCHEMAS


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    names = SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


# Made-up rows covering window bounds, ties, NULL keys, superseded charges and both ledger buckets.
GOLDEN = {
    "payment_intent": [
        dict(id="pi_1", created=ts("2024-09-01"), amount=1000, currency="usd", status="succeeded"),
        dict(id="pi_2", created=ts("2024-10-01"), amount=2000, currency="usd", status="succeeded"),
        dict(id="pi_3", created=ts("2024-11-01"), amount=3000, currency="eur", status="canceled"),
        dict(id="pi_4", created=ts("2024-08-31 23:59:59"), amount=4000, currency="usd", status="succeeded"),
        dict(id="pi_5", created=ts("2025-05-01"), amount=5000, currency="usd", status="succeeded"),
        dict(id="pi_6", created=ts("2024-12-01"), amount=6000, currency="eur", status="canceled"),
    ],
    "charge": [
        dict(id="ch_1", payment_intent_id="pi_1", created=ts("2024-09-01"), amount=1000, status="succeeded"),
        dict(id="ch_2a", payment_intent_id="pi_2", created=ts("2024-10-01"), amount=2000, status="succeeded"),
        dict(id="ch_2b", payment_intent_id="pi_2", created=ts("2024-10-02"), amount=2000, status="failed"),
        dict(id="ch_2c", payment_intent_id="pi_2", created=ts("2024-10-02"), amount=2000, status="failed"),
        dict(id="ch_4a", payment_intent_id="pi_4", created=ts("2024-09-03"), amount=4000, status="succeeded"),
        dict(id="ch_4b", payment_intent_id="pi_4", created=ts("2024-09-02"), amount=4000, status="failed"),
        dict(id="ch_5", payment_intent_id="pi_5", created=ts("2025-05-01"), amount=5000, status="succeeded"),
        dict(id="ch_6", payment_intent_id="pi_6", created=ts("2024-12-01"), amount=6000, status="failed"),
        dict(id="ch_n1", payment_intent_id=None, created=ts("2024-10-05"), amount=700, status="succeeded"),
        dict(id="ch_n2", payment_intent_id=None, created=ts("2024-10-06"), amount=800, status="succeeded"),
    ],
    "balance_transaction": [
        dict(id="txn_9", source="ch_1", type="charge", created=ts("2024-09-01"), fee=30, net=970),
        dict(id="txn_10", source="ch_1", type="adjustment", created=ts("2024-09-05"), fee=50, net=-50),
        dict(id="txn_11", source="ch_1", type="reserved_funds", created=ts("2024-09-06"), fee=999, net=9999),
        dict(id="txn_12", source="ch_1", type=None, created=ts("2024-09-07"), fee=888, net=8888),
        dict(id="txn_13", source="ch_1", type="charge", created=ts("2024-08-31"), fee=777, net=7777),
        dict(id="txn_20", source="ch_2c", type="reserved_funds", created=ts("2024-10-02"), fee=0, net=-100),
        dict(id="txn_60", source="ch_6", type="payment", created=ts("2024-12-01"), fee=80, net=5920),
        dict(id="txn_61", source="ch_6", type="payment_failure_refund", created=ts("2024-12-04"), fee=-80, net=-5920),
        dict(id="txn_70", source="re_2", type="refund", created=ts("2024-09-11"), fee=0, net=-200),
    ],
    "refund": [
        dict(id="re_1", charge_id="ch_1", created=ts("2024-09-10"), amount=300, status="succeeded"),
        dict(id="re_2", charge_id="ch_1", created=ts("2024-09-11"), amount=200, status="pending", balance_transaction_id="txn_70"),
        dict(id="re_3", charge_id="ch_2a", created=ts("2024-10-03"), amount=2000, status="succeeded"),
    ],
    "dispute": [
        dict(id="dp_1", charge_id="ch_2c", created=ts("2024-10-10"), amount=2000, status="won", is_charge_refundable=True),
        dict(id="dp_2", charge_id="ch_2c", created=ts("2024-10-20"), amount=1500, status="open", is_charge_refundable=False),
    ],
}


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<table>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(_rows(name, rows), SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
