"""What payments earned, and how many customers come back to pay again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.functions.time import utc_date
from joinlens.plans.reports.queries import current


def payment_net_results(spark: SparkSession, source: str) -> DataFrame:
    """Per payment intent and currency: money of its charges, refunds and disputes, and what is left after fees.

    Every current ledger row counts once; rows that lead to no intent are one group, so the
    nets add up to the ledger's.  Reserves and rows without a type are left out.
    """
    charges = current(spark, source, "charge", ["payment_intent_id"]).select("id", "payment_intent_id")
    owners = charges
    for table in ("refund", "dispute"):
        money_back = current(spark, source, table, ["charge_id"]).select(F.col("id").alias("back"), "charge_id")
        owners = owners.union(money_back.join(charges, F.col("charge_id") == F.col("id")).select("back", "payment_intent_id"))
    ledger = current(spark, source, "balance_transaction", ["source", "type", "currency", "amount", "fee", "net"])
    # Summed per source first: a charge has several ledger rows, and a hot intent many charges.
    booked = ledger.where("type IS NOT NULL AND type <> 'reserved_funds'").groupBy("source", "currency").agg(
        *(F.sum(c).alias(c) for c in ("amount", "fee", "net")), F.count(F.lit(1)).alias("ledger_rows")
    )
    of_kind = lambda prefix: F.coalesce(F.sum(F.when(F.col("source").startswith(prefix), F.col("amount"))), F.lit(0))
    return booked.join(owners, F.col("source") == F.col("id"), "left").groupBy("payment_intent_id", "currency").agg(
        of_kind("ch_").alias("charge_amount"),
        of_kind("re_").alias("refund_amount"),
        of_kind("du_").alias("dispute_amount"),
        F.sum("fee").alias("fee"),
        F.sum("net").alias("net"),
        F.sum("ledger_rows").alias("ledger_rows"),
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Per month of first success and months since: how many of its customers paid successfully again."""
    paid = current(spark, source, "charge", ["customer", "created", "status"]).where("status = 'succeeded' AND customer IS NOT NULL")
    months = paid.select("customer", F.trunc(utc_date("created"), "month").alias("month")).distinct()
    firsts = months.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int")
    active = months.join(firsts, "customer").groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n"))
    latest = active.agg(F.max(F.add_months("cohort_month", F.col("months_after"))).alias("latest"))
    sizes = active.where("months_after = 0").select("cohort_month", F.col("n").alias("cohort_customers")).join(F.broadcast(latest))
    span = F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))
    grid = sizes.select("cohort_month", "cohort_customers", F.explode(span).alias("months_after"))
    n = F.coalesce("n", F.lit(0))
    return grid.join(active, ["cohort_month", "months_after"], "left").select(
        "cohort_month", "months_after", "cohort_customers", n.alias("active_customers"),
        F.round(n / F.col("cohort_customers") * 100, 2).alias("active_percentage"),
    )
