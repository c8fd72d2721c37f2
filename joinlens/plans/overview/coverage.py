"""What the payment overview shows of the replica, and why it leaves out the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.functions.text import normalized_code
from joinlens.functions.time import since
from joinlens.operators.latest import latest_per_key
from joinlens.plans.common import OVERVIEW_START
from joinlens.plans.overview.queries import EXCLUDED_TYPE, RECENCY
from joinlens.sources.tables import read_payment_tables


def _tally(rows: DataFrame, table: str, fate: Column, n: Column | int = 1, amount: Column | str = "amount") -> DataFrame:
    """Rows and money per fate and currency; ``n`` is how many replica rows one row stands for."""
    return rows.groupBy(F.lit(table).alias("table_name"), fate.alias("fate"), "currency").agg(
        F.sum(F.lit(n)).alias("row_count"), F.sum(amount).alias("total_amount")
    )


def _tally_latest(latest: DataFrame, table: str, fate: Column) -> DataFrame:
    """Counts latest rows under their own ``fate`` and takes them off those counted as not latest."""
    counted = F.array(*(F.struct(f.alias("fate"), F.lit(n).alias("n")) for f, n in ((fate, 1), (F.lit("not_latest"), -1))))
    rows = latest.select("currency", "amount", F.inline(counted))
    return _tally(rows, table, F.col("fate"), F.col("n"), F.col("n") * F.col("amount"))


def overview_coverage(spark: SparkSession, source: str, start=OVERVIEW_START) -> DataFrame:
    """Rows and money of every table by their fate in the overview: shown, or why not.

    Only the latest row of each payment or charge is joined.  All others are counted as the
    total less these rows, so no hot key is sorted or joined row by row.
    """
    tables = read_payment_tables(spark, source)
    old = ~F.coalesce(since("created", start), F.lit(False))
    intents, charges, ledger = (tables[t] for t in ("payment_intent", "charge", "balance_transaction"))

    latest = latest_per_key(
        charges.where(~old & F.col("payment_intent_id").isNotNull()).select("payment_intent_id", *RECENCY, "amount", "currency"),
        "payment_intent_id", RECENCY,
    )
    known = intents.where(~old).select(F.col("id").alias("intent")).distinct()
    latest = checkpointed(latest.join(known, F.col("payment_intent_id") == F.col("intent"), "left"))
    shown = latest.where("intent IS NOT NULL").select(F.col("id").alias("shown_charge")).distinct()
    parts = [
        _tally(intents, "payment_intent", F.when(old, "before_start").otherwise("shown")),
        _tally(charges, "charge", F.when(old, "before_start").when(F.col("payment_intent_id").isNull(), "no_intent_id").otherwise("not_latest")),
        _tally_latest(latest, "charge", F.when(F.col("intent").isNull(), "intent_missing").otherwise("shown")),
    ]
    visible = F.when(F.col("shown_charge").isNull(), "charge_not_shown").otherwise("shown")
    for table in ("refund", "dispute"):
        rows = tables[table]
        newest = latest_per_key(rows.where(~old).select("charge_id", *RECENCY, "amount", "currency"), "charge_id", RECENCY)
        parts += [
            _tally(rows, table, F.when(old, "before_start").otherwise("not_latest")),
            _tally_latest(newest.join(shown, F.col("charge_id") == F.col("shown_charge"), "left"), table, visible),
        ]
    reserved = F.col("type").isNull() | (F.col("type") == EXCLUDED_TYPE)
    booked = ledger.where(~old & ~reserved).groupBy("source", "currency").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    parts += [
        _tally(ledger.where(old | reserved), "balance_transaction", F.when(old, "before_start").otherwise("type_excluded")),
        _tally(booked.join(shown, F.col("source") == F.col("shown_charge"), "left"), "balance_transaction", visible, F.col("n")),
    ]
    return reduce(DataFrame.union, parts).groupBy("table_name", "fate", normalized_code("currency").alias("currency")).agg(
        F.sum("row_count").alias("row_count"), F.sum("total_amount").alias("total_amount")
    ).where("row_count > 0")
