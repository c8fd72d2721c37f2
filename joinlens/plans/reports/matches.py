"""Charges and intents brought together: pairs that lost their reference, and the versions that were in force together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.functions.text import normalized_code
from joinlens.operators.latest import current_state
from joinlens.operators.matching import best_pairs
from joinlens.operators.skew import spread_left_join
from joinlens.sources.tables import read_table

DAY_MICROS = 86_400_000_000
# An intent comes at most this many days before its charge, and their amounts differ by one in a hundred at most.
DAYS_BEFORE = 7
AMOUNT_SHARE = 100


def _band(amount: Column) -> Column:
    """A number that grows with the amount, by one for about two hundredths more."""
    return F.floor(F.log1p(amount.cast("double")) * 50).cast("int")


def unlinked_charge_matches(spark: SparkSession, source: str) -> DataFrame:
    """Succeeded charges without an intent id, each paired with an intent that no charge points to.

    Both are filed by currency, band of amounts and day, so a charge meets only intents that can fit, and a price
    that very many customers pay is spread over as many tasks as there are days.  Of all fitting pairs, those nearest in amount and then in
    time are chosen first, and no charge or intent is used twice.
    """
    columns = ["id", "synced_at", "created", "amount", "currency", "customer"]
    charges = read_table(spark, source, "charge")
    intents = current_state(read_table(spark, source, "payment_intent").select(*columns))
    unused = intents.join(charges.select("payment_intent_id"), intents["id"] == charges["payment_intent_id"], "left_anti").where("amount >= 0")
    unlinked = current_state(charges.select(*columns, "status", "payment_intent_id")).where("status = 'succeeded' AND payment_intent_id IS NULL AND amount >= 0")
    day, code = F.floor(F.unix_micros("created") / DAY_MICROS).cast("int"), normalized_code("currency")
    filed = unused.select(
        F.struct(code.alias("code"), _band(F.col("amount")).alias("band"), day.alias("day")).alias("place"),
        F.col("id").alias("payment_intent_id"), F.col("customer").alias("of"), F.col("amount").alias("asked"), F.col("created").alias("begun"),
    )
    least, most = F.col("amount") * AMOUNT_SHARE / (AMOUNT_SHARE + 1), F.col("amount") * AMOUNT_SHARE / (AMOUNT_SHARE - 1)
    bands = F.explode(F.sequence(_band(F.floor(least)), _band(F.ceil(most))))
    looked_up = unlinked.withColumn("band", bands).withColumn("day", F.explode(F.sequence(day - DAYS_BEFORE, day))).select(
        F.struct(code.alias("code"), "band", "day").alias("place"), F.col("id").alias("charge_id"), "customer", "amount", "created"
    )
    apart = F.unix_micros("created") - F.unix_micros("begun")
    difference = F.col("amount") - F.col("asked")
    pairs = looked_up.join(filed, "place").where(
        (AMOUNT_SHARE * F.abs(difference) <= F.col("asked"))
        & apart.between(0, DAYS_BEFORE * DAY_MICROS)
        & F.coalesce(F.col("customer") == F.col("of"), F.lit(True))
    )
    ranked = pairs.select(F.abs(difference).alias("off"), apart.alias("apart"), "charge_id", "payment_intent_id", difference.alias("amount_difference"))
    chosen = best_pairs(ranked.drop("amount_difference"), "charge_id", "payment_intent_id", ["off", "apart"])
    return chosen.join(ranked.select("charge_id", "payment_intent_id", "amount_difference"), ["charge_id", "payment_intent_id"]).select(
        "charge_id", "payment_intent_id", "amount_difference", F.floor(F.col("apart") / 1_000_000).alias("seconds_apart")
    )


def versions_in_force(spark: SparkSession, source: str) -> DataFrame:
    """Each version of a charge with the version of its intent that the replica knew when the charge's version arrived.

    An intent's version is in force from its arrival until that of the next one.  Joining on these spans gives one
    row per charge version at most, and the charges of a hot intent are spread over many tasks.
    """
    charges = read_table(spark, source, "charge").groupBy(F.col("id").alias("charge_id"), F.col("synced_at").alias("charge_synced_at")).agg(
        F.min("status").alias("charge_status"), F.min("payment_intent_id").alias("payment_intent_id")
    )
    versions = read_table(spark, source, "payment_intent").groupBy("id", "synced_at").agg(F.min("status").alias("status"), F.min("amount").alias("amount"))
    known = versions.groupBy(F.col("id").alias("payment_intent_id")).agg(F.array_sort(F.collect_list(F.struct("synced_at", "status", "amount"))).alias("versions"))
    joined = spread_left_join(charges, known, "payment_intent_id")
    last = F.element_at(F.filter("versions", lambda v: v["synced_at"] <= F.col("charge_synced_at")), -1)
    in_force = F.when(F.size(F.filter("versions", lambda v: v["synced_at"] <= F.col("charge_synced_at"))) > 0, last)
    return joined.withColumn("v", in_force).select(
        "charge_id", "charge_synced_at", "charge_status", "payment_intent_id",
        F.col("v.synced_at").alias("intent_synced_at"), F.col("v.status").alias("intent_status"), F.col("v.amount").alias("intent_amount"),
    )
