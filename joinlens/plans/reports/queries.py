"""Operational payment reports over the current state of the replica.

Every report first reduces the tables it reads to their current state (the
newest synced version per id) and then aggregates or joins them with
built-in expressions only.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.checkpoints import stored
from joinlens.functions.lists import string_list
from joinlens.functions.time import utc_date, utc_instant
from joinlens.operators.latest import current_state
from joinlens.operators.sketches import heavy_hitters
from joinlens.sources.tables import read_table


def current(spark: SparkSession, source: str, table: str, cols: list[str] | None = None) -> DataFrame:
    """Current state of ``table``, optionally only ``cols`` (id and synced_at are always used)."""
    df = read_table(spark, source, table)
    if cols is not None:
        keep = ["id"] + [c for c in cols if c != "id"] + (["synced_at"] if "synced_at" not in cols else [])
        df = df.select(*keep)
    return current_state(df)


def _sum0(expr) -> F.Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("long")


def charge_refund_dispute_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per charge: refund and dispute counts and totals over current versions (not latest-only)."""
    refunds = current(spark, source, "refund", ["charge_id", "amount", "status"])
    disputes = current(spark, source, "dispute", ["charge_id", "amount", "status"])
    r = refunds.groupBy("charge_id").agg(
        F.count(F.lit(1)).alias("refund_count"),
        _sum0(F.when(F.col("status") == "succeeded", F.col("amount"))).alias("succeeded_refund_amount"),
    )
    d = disputes.groupBy(F.col("charge_id").alias("_d_charge")).agg(
        F.count(F.lit(1)).alias("dispute_count"),
        _sum0(F.col("amount")).alias("disputed_amount"),
        _sum0(F.when(F.col("status") == "lost", F.col("amount"))).alias("lost_dispute_amount"),
    )
    joined = r.join(d, r["charge_id"] == d["_d_charge"], "full")
    return joined.select(
        F.coalesce(F.col("charge_id"), F.col("_d_charge")).alias("charge_id"),
        F.coalesce(F.col("refund_count"), F.lit(0)).cast("long").alias("refund_count"),
        F.coalesce(F.col("succeeded_refund_amount"), F.lit(0)).cast("long").alias("succeeded_refund_amount"),
        F.coalesce(F.col("dispute_count"), F.lit(0)).cast("long").alias("dispute_count"),
        F.coalesce(F.col("disputed_amount"), F.lit(0)).cast("long").alias("disputed_amount"),
        F.coalesce(F.col("lost_dispute_amount"), F.lit(0)).cast("long").alias("lost_dispute_amount"),
    )


BOOKING_TYPES = ("charge", "payment")


def charge_ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Each succeeded charge against its booking ledger rows: ok, missing, multiple or amount_mismatch."""
    charges = current(spark, source, "charge", ["amount", "status"]).where(F.col("status") == "succeeded")
    ledger = current(spark, source, "balance_transaction", ["source", "type", "amount", "fee", "net"])
    bookings = (
        ledger.where(F.col("type").isin(*BOOKING_TYPES))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("ledger_rows"),
            F.sum("amount").cast("long").alias("ledger_amount"),
            F.sum("fee").cast("long").alias("ledger_fee"),
            F.sum("net").cast("long").alias("ledger_net"),
        )
    )
    joined = charges.join(bookings, charges["id"] == bookings["source"], "left")
    n = F.coalesce(F.col("ledger_rows"), F.lit(0))
    result = (
        F.when(n == 0, F.lit("missing"))
        .when(n > 1, F.lit("multiple"))
        .when(F.col("ledger_amount") != F.col("amount"), F.lit("amount_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        F.col("id").alias("charge_id"),
        F.col("amount").alias("charge_amount"),
        n.cast("long").alias("ledger_rows"),
        "ledger_amount",
        "ledger_fee",
        "ledger_net",
        result.alias("result"),
    )


def dispute_evidence_due(spark: SparkSession, source: str, as_of: str = "2025-08-01", days: int = 7) -> DataFrame:
    """Disputes awaiting a response whose evidence is due within ``days`` of ``as_of``, soonest first."""
    start = utc_instant(as_of)
    end = start + timedelta(days=days)
    disputes = current(spark, source, "dispute")
    due = F.col("evidence_details_due_by")
    open_soon = disputes.where(
        (F.col("status") == "needs_response") & (due >= F.lit(start)) & (due < F.lit(end))
    )
    hours = F.floor((F.unix_micros(due) - F.unix_micros(F.lit(start))) / F.lit(3_600_000_000))
    return open_soon.select(
        F.col("id").alias("dispute_id"),
        "charge_id",
        "amount",
        "currency",
        "reason",
        "evidence_details_due_by",
        hours.cast("long").alias("hours_left"),
    ).orderBy("evidence_details_due_by", "dispute_id")


def intent_attempt_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Per current intent: attempts, successes, failures, first success and how the last attempt ended."""
    intents = current(spark, source, "payment_intent", ["status"])
    charges = current(spark, source, "charge", ["payment_intent_id", "status", "created"]).where(
        F.col("payment_intent_id").isNotNull()
    )
    s = F.col("status")
    per_intent = charges.groupBy(F.col("payment_intent_id").alias("_pi")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == "succeeded").alias("succeeded_attempts"),
        F.count_if(s == "failed").alias("failed_attempts"),
        F.min(F.when(s == "succeeded", F.col("created"))).alias("first_success_at"),
        F.max(F.struct("created", "id", "status")).alias("_last"),
    )
    joined = intents.join(per_intent, intents["id"] == per_intent["_pi"], "left")
    return joined.select(
        F.col("id").alias("payment_intent_id"),
        F.col("status").alias("intent_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("succeeded_attempts"), F.lit(0)).cast("long").alias("succeeded_attempts"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("long").alias("failed_attempts"),
        "first_success_at",
        F.col("_last.status").alias("last_attempt_status"),
    )


def payment_method_type_mix(spark: SparkSession, source: str) -> DataFrame:
    """Current intents and succeeded intents per allowed payment method (from the JSON list).

    Intents whose list is NULL, not valid JSON or empty are counted under a
    NULL method.
    """
    intents = current(spark, source, "payment_intent", ["payment_method_types", "status"])
    methods = F.array_distinct(F.filter(string_list(intents, "payment_method_types"), lambda m: m.isNotNull()))
    listed = F.when(F.size(methods) > 0, methods).otherwise(F.array(F.lit(None).cast("string")))
    exploded = intents.select("status", F.explode(listed).alias("method"))
    return exploded.groupBy("method").agg(
        F.count(F.lit(1)).alias("intents"), F.count_if(F.col("status") == "succeeded").alias("succeeded_intents")
    )


def ledger_daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Ledger rows, amount, fee and net per UTC day, currency and reporting category."""
    ledger = current(spark, source, "balance_transaction", ["created", "currency", "reporting_category", "amount", "fee", "net"])
    return ledger.groupBy(utc_date("created").alias("day"), "currency", "reporting_category").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("amount").cast("long").alias("amount"),
        F.sum("fee").cast("long").alias("fee"),
        F.sum("net").cast("long").alias("net"),
    )


def refunded_and_disputed_charges(spark: SparkSession, source: str) -> DataFrame:
    """Charges with a succeeded refund and a live dispute, where money may be returned twice."""
    refunds = current(spark, source, "refund", ["charge_id", "amount", "created", "status"]).where(
        F.col("status") == "succeeded"
    )
    disputes = current(spark, source, "dispute", ["charge_id", "amount", "created", "status"]).where(
        F.col("status") != "warning_closed"
    )
    r = refunds.groupBy("charge_id").agg(
        F.sum("amount").cast("long").alias("refunded_amount"), F.min("created").alias("first_refund_at")
    )
    d = disputes.groupBy(F.col("charge_id").alias("_d")).agg(
        F.sum("amount").cast("long").alias("disputed_amount"), F.min("created").alias("first_dispute_at")
    )
    both = r.join(d, r["charge_id"] == d["_d"], "inner")
    return both.select(
        "charge_id",
        "refunded_amount",
        "disputed_amount",
        "first_refund_at",
        "first_dispute_at",
        (F.col("first_refund_at") < F.col("first_dispute_at")).alias("refund_first"),
    )


def refund_intent_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Refunds whose own intent reference disagrees with their charge's (both current versions).

    ``mismatch`` is ``different`` (both set, not equal), ``missing_on_refund`` or
    ``missing_on_charge``.  Refunds of charges absent from the replica are left
    to ``orphan_references``.
    """
    refunds = current(spark, source, "refund", ["charge_id", "payment_intent_id"])
    charges = current(spark, source, "charge", ["payment_intent_id"]).select(
        F.col("id").alias("_charge"), F.col("payment_intent_id").alias("charge_intent_id")
    )
    pairs = refunds.join(charges, refunds["charge_id"] == charges["_charge"], "inner")
    refund_intent = F.col("payment_intent_id")
    charge_intent = F.col("charge_intent_id")
    mismatch = (
        F.when(refund_intent.isNull() & charge_intent.isNotNull(), F.lit("missing_on_refund"))
        .when(refund_intent.isNotNull() & charge_intent.isNull(), F.lit("missing_on_charge"))
        .when(refund_intent != charge_intent, F.lit("different"))
    )
    return pairs.select(
        F.col("id").alias("refund_id"),
        "charge_id",
        refund_intent.alias("refund_intent_id"),
        "charge_intent_id",
        mismatch.alias("mismatch"),
    ).where(F.col("mismatch").isNotNull())


def available_balance_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Per currency and UTC day of availability: net becoming available and the running total.

    The running total is a window over the daily aggregate (currencies x days),
    never over raw ledger rows.
    """
    ledger = current(spark, source, "balance_transaction", ["currency", "available_on", "net"])
    daily = ledger.groupBy("currency", utc_date("available_on").alias("day")).agg(
        F.sum("net").cast("long").alias("net_available")
    )
    running = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("currency", "day", "net_available", F.sum("net_available").over(running).cast("long").alias("cumulative_net"))


def ledger_root_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Every current ledger row traced to its root charge and that charge's payment intent."""
    ledger = current(spark, source, "balance_transaction", ["source", "type"])
    refunds = current(spark, source, "refund", ["charge_id"]).select(
        F.col("id").alias("_re"), F.col("charge_id").alias("_re_charge")
    )
    disputes = current(spark, source, "dispute", ["charge_id"]).select(
        F.col("id").alias("_du"), F.col("charge_id").alias("_du_charge")
    )
    charges = current(spark, source, "charge", ["payment_intent_id"]).select(
        F.col("id").alias("_ch"), F.col("payment_intent_id").alias("root_payment_intent_id")
    )
    src = F.col("source")
    out = ledger.join(refunds, src.startswith("re_") & (src == F.col("_re")), "left")
    out = out.join(disputes, src.startswith("du_") & (src == F.col("_du")), "left")
    root = (
        F.when(src.startswith("ch_"), src)
        .when(src.startswith("re_"), F.col("_re_charge"))
        .when(src.startswith("du_"), F.col("_du_charge"))
    )
    out = out.withColumn("root_charge_id", root)
    out = out.join(charges, F.col("root_charge_id") == F.col("_ch"), "left")
    return out.select(
        F.col("id").alias("balance_transaction_id"), "source", "type", "root_charge_id", "root_payment_intent_id"
    )


def stratified_charge_sample(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of current charges from every status, reproducibly.

    Each charge is kept when a hash of its id and ``seed``, mapped to [0, 1),
    falls below ``fraction``, so every stratum is sampled at the same rate and
    a rerun draws the same rows.
    """
    charges = current(spark, source, "charge")
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return charges.where(u < F.lit(fraction))


ORPHAN_REFERENCES = (
    ("charge.payment_intent_id", "charge", "payment_intent_id", "payment_intent", None),
    ("refund.charge_id", "refund", "charge_id", "charge", None),
    ("dispute.charge_id", "dispute", "charge_id", "charge", None),
    ("charge.balance_transaction_id", "charge", "balance_transaction_id", "balance_transaction", None),
    ("refund.balance_transaction_id", "refund", "balance_transaction_id", "balance_transaction", None),
    ("dispute.balance_transaction", "dispute", "balance_transaction", "balance_transaction", None),
    ("balance_transaction.source", "balance_transaction", "source", "charge", "ch_"),
    ("balance_transaction.source", "balance_transaction", "source", "refund", "re_"),
    ("balance_transaction.source", "balance_transaction", "source", "dispute", "du_"),
)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """References whose target id exists in no row of the referenced table.

    The distinct ids referred to are looked up first, so a hot id is looked up once; the rows
    that refer to missing ones follow.
    """
    links: dict[str, list[Column]] = {}
    for reference, child, column, parent, prefix in ORPHAN_REFERENCES:
        link = F.struct(F.lit(reference).alias("reference"), F.lit(parent).alias("parent"), F.col(column).alias("missing_id"))
        links.setdefault(child, []).append(link if prefix is None else F.when(F.col(column).startswith(prefix), link))
    references = reduce(DataFrame.union, (
        read_table(spark, source, child).select(F.col("id").alias("child_id"), F.inline(F.filter(F.array(*found), lambda x: x["missing_id"].isNotNull())))
        for child, found in links.items()
    ))
    ids = reduce(DataFrame.union, (
        read_table(spark, source, parent).select(F.lit(parent).alias("parent"), F.col("id").alias("missing_id"))
        for parent in dict.fromkeys(parent for _, _, _, parent, _ in ORPHAN_REFERENCES)
    ))
    missing = references.select("parent", "missing_id").distinct().join(ids, ["parent", "missing_id"], "left_anti")
    return references.join(missing, ["parent", "missing_id"], "left_semi").select("reference", "child_id", "missing_id").distinct()


def heavy_hitter_intents(spark: SparkSession, source: str, counters: int = 10_000) -> DataFrame:
    """Intent ids holding about one percent or more of all charge rows, in one bounded-memory pass.

    With 10,000 counters an estimate is off by at most 0.035% of all rows.  Reporting estimates of
    at least 0.75% therefore includes every id with 1% or more and none below 0.7%.
    """
    hits = heavy_hitters(read_table(spark, source, "charge"), "payment_intent_id", min_share=0.0075, counters=counters)
    return hits.select(F.col("key").alias("payment_intent_id"), F.col("estimate").alias("approx_rows"))


def linked_payment_groups(spark: SparkSession, source: str) -> DataFrame:
    """Customers and payment intents grouped into connected clusters through intents and charges.

    Edges: a current intent to its customer, and a current charge's intent to
    the charge's customer.  The group id is the smallest node id in the
    cluster; every node with at least one edge gets a row.
    """
    from joinlens.operators.graph import connected_components

    intents = current(spark, source, "payment_intent", ["customer"])
    charges = current(spark, source, "charge", ["customer", "payment_intent_id"])
    edges = intents.select(F.col("id").alias("pi"), F.col("customer").alias("cus")).unionByName(
        charges.select(F.col("payment_intent_id").alias("pi"), F.col("customer").alias("cus"))
    ).where(F.col("pi").isNotNull() & F.col("cus").isNotNull())
    edges = stored(edges.distinct())
    nodes = (
        edges.select(F.col("pi").alias("node_id"), F.lit("payment_intent").alias("node_type"))
        .unionByName(edges.select(F.col("cus").alias("node_id"), F.lit("customer").alias("node_type")))
        .distinct()
    )
    components = connected_components(edges, "pi", "cus")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    labelled = nodes.join(components, nodes["node_id"] == components["node"], "inner").join(sizes, "component")
    return labelled.select("node_id", "node_type", F.col("component").alias("group_id"), "group_size")
