"""Fan-out details: parent keys with several child rows, the rows nested.

All four reports window both tables on their own ``created``, keep NULL child
keys as one group (it matches no parent), and sort largest groups first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.functions.time import in_window
from joinlens.operators.fanout import fanout_details as nest_fanout, numbered_in_groups
from joinlens.plans.common import AUDIT_END, AUDIT_START
from joinlens.sources.tables import read_table

_DETAIL = ("id", "created", "amount", "status")
_PARENT_CHARGE = {
    "charge_created": "created",
    "charge_amount": "amount",
    "charge_currency": "currency",
    "charge_status": "status",
}


def _windowed(spark, source, table, start, end) -> DataFrame:
    return read_table(spark, source, table).where(in_window("created", start, end))


def charge_fanout(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END, sort: bool = True) -> DataFrame:
    charges = _windowed(spark, source, "charge", start, end)
    intents = _windowed(spark, source, "payment_intent", start, end)
    return nest_fanout(
        charges,
        intents,
        "payment_intent_id",
        "id",
        key_name="payment_intent_id",
        count_name="charge_count",
        details_name="charge_details",
        detail_fields=_DETAIL,
        parent_fields={
            "pi_created": "created",
            "pi_amount": "amount",
            "pi_currency": "currency",
            "pi_status": "status",
        },
        sort=sort,
    )


def fanout_details(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Intent ids that several windowed charges point to, charges nested, intent fields attached."""
    return charge_fanout(spark, source, start, end, sort=True)


def unnest_fanout_details(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """:func:`fanout_details` laid out flat: one numbered row per charge, without nesting any group."""
    charges = _windowed(spark, source, "charge", start, end).select("payment_intent_id", *_DETAIL)
    numbered = numbered_in_groups(charges, "payment_intent_id", "created", ("created", "id", "amount", "status"))
    intents = _windowed(spark, source, "payment_intent", start, end).select(
        F.col("id").alias("_intent"), *(F.col(c).alias(f"pi_{c}") for c in ("created", "amount", "currency", "status"))
    )
    shared = numbered.where(F.col("group_rows") > 1)
    return shared.join(intents, F.col("payment_intent_id") == F.col("_intent"), "left").select(
        "payment_intent_id",
        F.col("group_rows").alias("charge_count"),
        "position",
        *(F.col(c).alias(f"charge_{c}") for c in _DETAIL),
        "pi_created",
        "pi_amount",
        "pi_currency",
        "pi_status",
    )


def fanout_details_in_pieces(
    spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END, piece_rows: int = 1000
) -> DataFrame:
    """Intent ids that several windowed charges point to, charges nested ``piece_rows`` to a row, so that no cell grows without bound."""
    charges = _windowed(spark, source, "charge", start, end).select("payment_intent_id", "synced_at", *_DETAIL)
    numbered = numbered_in_groups(charges, "payment_intent_id", "created", ("created", "id", "synced_at"))
    piece = F.floor((F.col("position") - 1) / piece_rows) + 1
    placed = F.array_sort(F.collect_list(F.struct("position", F.struct(*_DETAIL).alias("detail"))))
    return (
        numbered.where(F.col("group_rows") > 1)
        .groupBy("payment_intent_id", piece.alias("piece"))
        .agg(F.max("group_rows").alias("charge_count"), placed.alias("placed"))
        .select("payment_intent_id", "charge_count", "piece", F.col("placed.detail").alias("charge_details"))
    )


def refund_fanout_details(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Charges refunded more than once in the window, refunds nested, charge fields attached."""
    return nest_fanout(
        _windowed(spark, source, "refund", start, end),
        _windowed(spark, source, "charge", start, end),
        "charge_id",
        "id",
        key_name="charge_id",
        count_name="refund_count",
        details_name="refund_details",
        detail_fields=_DETAIL,
        parent_fields=_PARENT_CHARGE,
    )


def dispute_fanout_details(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Charges disputed more than once in the window, disputes nested, charge fields attached."""
    return nest_fanout(
        _windowed(spark, source, "dispute", start, end),
        _windowed(spark, source, "charge", start, end),
        "charge_id",
        "id",
        key_name="charge_id",
        count_name="dispute_count",
        details_name="dispute_details",
        detail_fields=_DETAIL,
        parent_fields=_PARENT_CHARGE,
    )


def ledger_fanout_details(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Ledger sources with several windowed ledger rows, rows nested, source charge fields attached."""
    return nest_fanout(
        _windowed(spark, source, "balance_transaction", start, end),
        _windowed(spark, source, "charge", start, end),
        "source",
        "id",
        key_name="source",
        count_name="ledger_count",
        details_name="ledger_details",
        detail_fields=("id", "created", "amount", "type"),
        parent_fields=_PARENT_CHARGE,
    )
