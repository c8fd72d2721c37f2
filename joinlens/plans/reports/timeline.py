"""The history of each payment as one list of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.functions.text import normalized_code
from joinlens.operators.sketches import heavy_hitters
from joinlens.operators.skew import HOT_SHARE
from joinlens.plans.reports.queries import current

# Events of one instant are listed in this order.
EVENT_KINDS = ("payment_intent", "charge", "balance_transaction", "refund", "dispute")
ORDER = ("created", "place", "id")


def placed(history: DataFrame) -> DataFrame:
    """Events with ``event_number`` and ``running_net``, each payment's put in order by one task.

    As in :func:`placed_by_hour`, events without a time or currency take a place but are left out, and
    the sum is null until its hour has a known net.
    """
    so_far = Window.partitionBy("intent", "money").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    last_known = F.max(F.when(F.col("net").isNotNull(), F.col("hour"))).over(so_far)
    return history.withColumns({
        "event_number": F.row_number().over(Window.partitionBy("intent").orderBy(*ORDER)).cast("long"),
        "running_net": F.when(last_known == F.col("hour"), F.sum("net").over(so_far)),
    }).where("intent IS NOT NULL AND hour IS NOT NULL AND money IS NOT NULL")


def placed_by_hour(history: DataFrame) -> DataFrame:
    """Events with ``event_number`` and ``running_net``, each payment's spread over many tasks.

    Places and sums are taken within each hour and moved on by those of earlier hours.
    """
    hours = history.groupBy("intent", "hour", "money").agg(F.count("*").alias("n"), F.sum("net").alias("hour_net"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "intent", "hour", "money",
        F.coalesce(F.sum("n").over(earlier("intent")), F.lit(0)).alias("events_before"),
        F.coalesce(F.sum("hour_net").over(earlier("intent", "money")), F.lit(0)).alias("net_before"),
    )
    inside = history.withColumns({
        "number": F.row_number().over(Window.partitionBy("intent", "hour").orderBy(*ORDER)),
        "hour_net": F.sum("net").over(Window.partitionBy("intent", "hour", "money").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)),
    })
    return inside.join(hours, ["intent", "hour", "money"]).select(
        *history.columns,
        (F.col("events_before") + F.col("number")).alias("event_number"),
        (F.col("net_before") + F.col("hour_net")).alias("running_net"),
    )


def payment_timeline(spark: SparkSession, source: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Every current row that belongs to a payment, numbered in order of time, with the money so far.

    ``running_net`` adds up the ledger's net in the currency of the event.  Only payments with at least
    ``hot_share`` of all events are worked out hour by hour: few can have so many, and for the
    others one shuffle of their events is enough.
    """
    fields = ["created", "status", "amount", "currency"]
    charges = checkpointed(current(spark, source, "charge", [*fields, "payment_intent_id"]).withColumnRenamed("payment_intent_id", "intent"))
    owners = charges.select(F.col("id").alias("owner"), "intent").where("intent IS NOT NULL")
    events = {
        "payment_intent": current(spark, source, "payment_intent", fields).withColumn("intent", F.col("id")),
        "charge": charges.where("intent IS NOT NULL"),
    }
    sources = owners
    for table in ("refund", "dispute"):
        rows = current(spark, source, table, [*fields, "charge_id"])
        events[table] = rows.join(owners, F.col("charge_id") == F.col("owner"))
        sources = sources.union(events[table].select("id", "intent"))
    ledger = current(spark, source, "balance_transaction", [*fields, "net", "source"])
    events["balance_transaction"] = ledger.join(sources, F.col("source") == F.col("owner"))

    parts = []
    for place, kind in enumerate(EVENT_KINDS):
        net = F.col("net") if kind == "balance_transaction" else F.lit(0).cast("long")
        parts.append(events[kind].select("intent", F.lit(place).alias("place"), "id", "created", "status", "amount", normalized_code("currency").alias("money"), net.alias("net")))
    history = checkpointed(reduce(DataFrame.union, parts).withColumn("hour", F.floor(F.unix_seconds("created") / 3600)))

    hot = F.broadcast(heavy_hitters(history, "intent", hot_share).select(F.col("key").alias("intent")))
    events = placed(history.join(hot, "intent", "left_anti")).unionByName(placed_by_hour(history.join(hot, "intent", "left_semi")))
    kinds = F.array(*(F.lit(k) for k in EVENT_KINDS))
    return events.select(
        F.col("intent").alias("payment_intent_id"),
        "event_number",
        kinds[F.col("place")].alias("event_kind"),
        F.col("id").alias("event_id"),
        F.col("created").alias("event_time"),
        "status",
        "amount",
        "running_net",
    )
