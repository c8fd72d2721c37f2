"""Declared schemas of the five replicated payment tables, and of payments taken at shop tills.

Each replica row is one synced version of an object: ``synced_at`` is when the
replica received it, so an ``id`` repeats once per version.  Money is in minor
units (``bigint``); every timestamp is a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_TABLES = ("payment_intent", "charge", "balance_transaction", "refund", "dispute")

_DDL = {
    "payment_intent": (
        "id string, created timestamp, amount bigint, currency string, status string, "
        "payment_method_types string, customer string, description string, metadata string, "
        "synced_at timestamp"
    ),
    "charge": (
        "id string, payment_intent_id string, customer string, amount bigint, currency string, "
        "description string, failure_code string, failure_message string, outcome_type string, "
        "outcome_seller_message string, status string, balance_transaction_id string, "
        "created timestamp, synced_at timestamp"
    ),
    "balance_transaction": (
        "id string, amount bigint, available_on timestamp, created timestamp, currency string, "
        "description string, fee bigint, net bigint, source string, status string, type string, "
        "reporting_category string, synced_at timestamp"
    ),
    "refund": (
        "id string, charge_id string, payment_intent_id string, amount bigint, currency string, "
        "created timestamp, status string, reason string, description string, "
        "balance_transaction_id string, synced_at timestamp"
    ),
    "dispute": (
        "id string, charge_id string, amount bigint, currency string, created timestamp, "
        "status string, reason string, evidence_details_due_by timestamp, "
        "is_charge_refundable boolean, balance_transaction string, synced_at timestamp"
    ),
    "till_charge": (
        "id string, payment_intent_id string, amount bigint, currency string, status string, "
        "created timestamp, synced_at timestamp"
    ),
}


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def schema_of(table: str) -> T.StructType:
    """The declared ``StructType`` of a payment table (every column nullable)."""
    fields = []
    for part in _DDL[table].split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: schema_of(name) for name in _DDL}
