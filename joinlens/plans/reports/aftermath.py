"""How soon charges are refunded or disputed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.operators.latest import current_state
from joinlens.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def time_to_dispute(spark: SparkSession, source: str) -> DataFrame:
    """The share of succeeded charges refunded, and the share disputed, within n days.

    A charge counts only for as long as it was observed: young ones would make the shares look low (a product-limit estimate).
    Charges are summed up by day first, so the running product goes over a few hundred rows.
    """
    charges = current_state(read_table(spark, source, "charge").select("id", "synced_at", "created", "status"))
    refunds = current_state(read_table(spark, source, "refund").select("id", "synced_at", "created", "status", "charge_id"))
    disputes = current_state(read_table(spark, source, "dispute").select("id", "synced_at", "created", "charge_id"))
    latest = [t.agg(F.max("created")).first()[0] for t in (charges, refunds, disputes)]
    observed = max((x for x in latest if x is not None), default=None)
    found = []
    for event, rows in (("refund", refunds.where("status = 'succeeded'")), ("dispute", disputes)):
        first = rows.groupBy(F.col("charge_id").alias("id")).agg(F.min("created").alias("happened"))
        ends = charges.where("status = 'succeeded'").join(first, "id", "left")
        lasted = F.unix_micros(F.coalesce("happened", F.lit(observed).cast("timestamp"))) - F.unix_micros("created")
        day = F.greatest(F.floor(lasted / DAY_MICROS), F.lit(0)).cast("int")
        found.append(ends.groupBy(F.lit(event).alias("event"), day.alias("day")).agg(F.count("*").alias("charges"), F.count("happened").alias("events")))
    days = reduce(DataFrame.unionAll, found)
    later = Window.partitionBy("event").orderBy(F.desc("day"))
    so_far = Window.partitionBy("event").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("charges").over(later)).where("events > 0")
    share = 1 - F.product(1 - F.col("events") / F.col("at_risk")).over(so_far)
    return at_risk.select("event", "day", "at_risk", "events", share.alias("share"))
