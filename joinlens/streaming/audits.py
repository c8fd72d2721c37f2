"""The charge-to-intent join audit, kept current from newly synced rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.functions.time import in_window, utc_date
from joinlens.operators.audit import audit_columns
from joinlens.plans.common import AUDIT_END, AUDIT_START, checkpoint_path, output_path
from joinlens.streaming.keyed import append_batch, read_log, source_tag
from joinlens.streaming.sources import replica_stream

# Audited tables, the key of each, and the name of its rows in the audit.
SIDES = {"charge": ("payment_intent_id", "charges"), "payment_intent": ("id", "pi")}
COUNTS = "month string, key string, charges long, pi long"


def take_in(spark: SparkSession, source: str, table: str, target: str, checkpoint: str, start, end, max_files_per_trigger: int | None = None) -> None:
    """Count the rows of ``table`` that earlier runs haven't seen, by month of syncing and key, into the folder ``target``.

    Only rows created in the audit window count, but others show that their month has rows.  The checkpoint records the files
    read, and a batch that is repeated after a stop replaces its own counts.
    """
    key, name = SIDES[table]
    inside = F.coalesce(in_window("created", start, end), F.lit(False))

    def add(batch: DataFrame, batch_id: int) -> None:
        month = F.substring(utc_date("synced_at").cast("string"), 1, 7)
        counts = batch.groupBy(month.alias("month"), F.when(inside, F.col(key)).alias("key")).agg(F.count_if(inside).alias("n"))
        sides = [F.when(F.lit(side == name), F.col("n")).otherwise(F.lit(0)).cast("long").alias(side) for side in ("charges", "pi")]
        append_batch(counts.select("month", "key", *sides), batch_id, target)

    stream = replica_stream(spark, source, table, max_files_per_trigger).writeStream.foreachBatch(add)
    query = stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def audit_history(counts: DataFrame) -> DataFrame:
    """The audit after each month, from ``(month, key, charges, pi)``: rows that came in that month, per key.

    A key changes the audit only in months in which rows with it came in, by what it adds to each class then and no longer adds from
    before.  So keys are summed up one by one, over few months each, and only the changes of whole months are added up in order.
    """
    months = counts.groupBy("month", "key").agg(F.sum("charges").alias("charges"), F.sum("pi").alias("pi"))
    so_far = Window.partitionBy("key").orderBy("month")
    state = months.withColumns({"left": F.sum("charges").over(so_far), "right": F.sum("pi").over(so_far)})

    def classes(left: F.Column, right: F.Column) -> dict[str, F.Column]:
        known = F.col("key").isNotNull()
        return {
            "matched_records": F.when(known, left * right).otherwise(0),
            "charges_only_records": F.when(known & (right == 0), left).otherwise(0),
            "pi_only_records": F.when(known & (left == 0), right).otherwise(0),
            "_unclassified": F.when(~known, left + right).otherwise(0),
            "total_charges_rows": left,
            "total_pi_rows": right,
        }

    now = classes(F.col("left"), F.col("right"))
    before = classes(F.col("left") - F.col("charges"), F.col("right") - F.col("pi"))
    changes = state.groupBy("month").agg(*(F.sum(now[c] - before[c]).alias(c) for c in now))
    # One row per month is left, so a single task can add them up.
    in_order = Window.partitionBy(F.lit(0)).orderBy("month")
    return changes.select("month", *(F.sum(c).over(in_order).alias(c) for c in now)).select("month", *audit_columns("charges", "pi"))


def join_audit_maintained(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END, max_files_per_trigger: int | None = None) -> DataFrame:
    """How charges matched payment intents after each month of syncing, brought up to date from rows not yet taken in.

    The stored state is a count per key and month, so the history comes out the same however the rows are split into runs.
    """
    name = f"join_audit-{start}-{end}-{source_tag(source)}"
    stored = []
    for table in SIDES:
        target = output_path(spark, "streams", name, table)
        take_in(spark, source, table, target, checkpoint_path(spark, name, table), start, end, max_files_per_trigger)
        counts = read_log(spark, target)
        stored.append(spark.createDataFrame([], COUNTS) if counts is None else counts.select("month", "key", "charges", "pi"))
    return audit_history(stored[0].unionAll(stored[1]))
