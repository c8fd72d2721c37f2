"""Structured Streaming jobs over the replica tables.

Every job reads a replica table as a stream of Parquet files, keeps its state
in a checkpointed streaming query plus keyed Parquet tables
(:mod:`joinlens.streaming.keyed`), and can be stopped and restarted at any
point: the checkpoint records which files were processed, and each
micro-batch writes to its own folder idempotently.

``start_*`` functions return the running :class:`StreamingQuery` for a
long-lived service (pass a ``processingTime`` interval).  The report
functions taking ``(spark, source)`` drain what is available
(``availableNow``) into folders named after the input and return the
maintained table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from joinlens.checkpoints import checkpointed
from joinlens.operators.latest import current_state
from joinlens.plans.common import OVERVIEW_START, checkpoint_path, output_path
from joinlens.plans.overview.queries import OVERVIEW_COLUMNS, overview_from
from joinlens.sources.schemas import PAYMENT_TABLES, SCHEMAS
from joinlens.streaming.changes import tables_of_intents, touched_intents
from joinlens.streaming.keyed import BATCH_COL, append_batch, newest_rows, read_keyed, read_log, source_tag, upsert_batch
from joinlens.streaming.sources import replica_stream

ON_TIME_HOURS = 48
# Keeps streaming state on disk; the default store keeps all of it on the heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MICROS_PER_HOUR = 3_600_000_000


def _trigger(writer, processing_time: str | None):
    if processing_time is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    tag = source_tag(source)
    return output_path(spark, "streams", f"{job}-{tag}"), checkpoint_path(spark, f"{job}-{tag}")


# --- current state by upsert ------------------------------------------------------


def start_upsert_stream(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert every version of ``table`` into the keyed table at ``target`` by id (newest synced_at wins)."""
    stream = replica_stream(spark, source, table, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, target, "id", "synced_at")
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).queryName(f"upsert_{table}_{source_tag(target)}").start()


def current_from_stream(spark: SparkSession, target: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current-state table maintained by :func:`start_upsert_stream`, optionally only ``columns`` (with id and synced_at among them)."""
    cols = SCHEMAS[table].fieldNames() if columns is None else list(columns)
    table_df = read_keyed(spark, target, "id", "synced_at", cols)
    if table_df is None:
        return spark.createDataFrame([], SCHEMAS[table]).select(*cols)
    return table_df


def replica_upsert_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the charge replica into a current-state charge table and return that table."""
    target, checkpoint = _folders(spark, "charge_upsert", source)
    _drain(start_upsert_stream(spark, source, "charge", target, checkpoint, None, max_files_per_trigger))
    return current_from_stream(spark, target, "charge")


# --- exact-copy removal ------------------------------------------------------------


def start_dedupe_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Pass each distinct (id, synced_at) charge row once into a Parquet table.

    The seen pairs live on the executors' disks and in the checkpoint, and the
    file sink commits each batch exactly once, so a restart emits nothing twice.
    """
    spark = spark.newSession()  # the setting below is for this stream alone
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = replica_stream(spark, source, "charge", max_files_per_trigger).dropDuplicates(["id", "synced_at"])
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, processing_time).start()


def charge_stream_dedupe(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct charge rows (one per id and synced_at) passed on by the dedupe stream."""
    target, checkpoint = _folders(spark, "charge_dedupe", source)
    _drain(start_dedupe_stream(spark, source, target, checkpoint, None, max_files_per_trigger))
    return spark.read.schema(SCHEMAS["charge"]).parquet(target)


# --- event-time windows over the on-time state ---------------------------------------


def on_time(hours: int = ON_TIME_HOURS) -> F.Column:
    """A row is on time when it reached the replica at most ``hours`` after it was created."""
    return (F.unix_micros("synced_at") - F.unix_micros("created")) <= F.lit(hours * MICROS_PER_HOUR)


def _outcome_batch(state: str, late: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flag = F.coalesce(on_time(), F.lit(False))
        upsert_batch(batch.where(flag), batch_id, state, "id", "synced_at")
        append_batch(batch.where(~flag), batch_id, late)
        batch.unpersist()

    return run


def start_on_time_stream(
    spark: SparkSession,
    source: str,
    state: str,
    late: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each charge's newest on-time version at ``state``; route late rows to ``late``."""
    stream = replica_stream(spark, source, "charge", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_outcome_batch(state, late)).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def _on_time_state(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> tuple[DataFrame, str]:
    base, checkpoint = _folders(spark, "charge_on_time", source)
    state, late = f"{base}/state", f"{base}/late"
    _drain(start_on_time_stream(spark, source, state, late, checkpoint, None, max_files_per_trigger))
    return current_from_stream(spark, state, "charge"), late


def windowed_outcomes(state: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Per event-time window of ``created``: charges and their outcomes (one state row per charge)."""
    w = F.window("created", duration, slide) if slide else F.window("created", duration)
    s = F.col("status")
    return state.groupBy(w.alias("w")).agg(
        F.count("id").alias("charges"),
        *(F.count_if(s == outcome).alias(outcome) for outcome in ("succeeded", "failed", "pending")),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "charges", "succeeded", "failed", "pending"
    )


def hourly_charge_outcomes_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Charge outcomes per UTC hour of creation, from each charge's newest on-time version.

    Rows synced more than 48 hours after creation are late: they go to a
    late-rows table and never change the hourly counts.
    """
    state, _late = _on_time_state(spark, source, max_files_per_trigger)
    return windowed_outcomes(state, "1 hour")


def late_charge_rows(spark: SparkSession, source: str) -> DataFrame | None:
    """Rows routed to the late table by the on-time stream over ``source``."""
    base, _ = _folders(spark, "charge_on_time", source)
    log = read_log(spark, f"{base}/late")
    return None if log is None else log.drop("batch")


def failure_rate_sliding_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Charge failure rate in one-hour windows sliding every fifteen minutes (on-time versions)."""
    state, _late = _on_time_state(spark, source, max_files_per_trigger)
    counts = windowed_outcomes(state, "1 hour", "15 minutes")
    return counts.select(
        "window_start",
        "window_end",
        F.col("charges").alias("attempts"),
        "failed",
        (F.col("failed") / F.col("charges")).alias("failure_rate"),
    )


# --- retry sessions ----------------------------------------------------------------


def retry_sessions(charges: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each intent's charges into sessions split by more than ``gap_minutes`` of quiet.

    Time is cut into slots as long as the gap.  Charges of one slot are always in one session,
    so they are summed up first, one row per intent and active slot.  Only these rows are
    put in order per intent: a hot intent has as many of them as its span of time has slots, however
    many charges it has.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("created")
    slots = (
        charges.where("payment_intent_id IS NOT NULL AND created IS NOT NULL")
        .groupBy("payment_intent_id", (micros - F.pmod(micros, F.lit(max(gap, 1)))).alias("_slot"))
        .agg(
            F.min("created").alias("_first"),
            F.max(F.struct("created", "id", "status")).alias("_last"),
            F.count(F.lit(1)).alias("_attempts"),
            F.count_if(F.col("status") == "failed").alias("_failed"),
        )
        .select("payment_intent_id", "_first", F.col("_last.created").alias("_end"), F.col("_last.status").alias("_status"), "_attempts", "_failed")
    )
    in_order = Window.partitionBy("payment_intent_id").orderBy("_first")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_end").over(in_order))
    started = slots.withColumn("_start", F.when(quiet.isNull() | (quiet > gap), F.col("_first")))
    placed = started.withColumn("session_start", F.max("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.groupBy("payment_intent_id", "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("_attempts").alias("attempts"),
        F.sum("_failed").alias("failed_attempts"),
        F.max_by("_status", "_end").alias("last_status"),
    )


def charge_retry_sessions(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Retry sessions of each intent over the current charge state kept by the upsert stream."""
    target, checkpoint = _folders(spark, "charge_upsert", source)
    _drain(start_upsert_stream(spark, source, "charge", target, checkpoint, None, max_files_per_trigger))
    return retry_sessions(current_from_stream(spark, target, "charge", ["id", "payment_intent_id", "status", "created", "synced_at"]))


# --- status changes ----------------------------------------------------------------


def status_changes(versions: DataFrame) -> DataFrame:
    """``(id, from_status, to_status, changed_at)`` for the first version and every status change."""
    order = Window.partitionBy("id").orderBy("synced_at")
    prev = F.lag("status").over(order)
    marked = versions.select("id", "status", "synced_at", prev.alias("from_status"), F.row_number().over(order).alias("_n"))
    changed = marked.where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("from_status")))
    return changed.select(
        "id", F.when(F.col("_n") > 1, F.col("from_status")).alias("from_status"), F.col("status").alias("to_status"), F.col("synced_at").alias("changed_at")
    )


def _versions_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    target, checkpoint = _folders(spark, f"{table}_versions", source)
    stream = replica_stream(spark, source, table, max_files_per_trigger).select("id", "synced_at", "status")
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, target, ["id", "synced_at"], "synced_at")
    ).option("checkpointLocation", checkpoint)
    _drain(_trigger(writer, None).start())
    versions = read_keyed(spark, target, ["id", "synced_at"], "synced_at", ["id", "synced_at", "status"])
    if versions is None:
        return spark.createDataFrame([], "id string, synced_at timestamp, status string")
    return versions


def dispute_status_changes_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each status change of each dispute, placed by synced_at whatever the arrival order."""
    changes = status_changes(_versions_stream(spark, source, "dispute", max_files_per_trigger))
    return changes.withColumnRenamed("id", "dispute_id")


def payment_intent_status_changes_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each status change of each payment intent, placed by synced_at whatever the arrival order."""
    changes = status_changes(_versions_stream(spark, source, "payment_intent", max_files_per_trigger))
    return changes.withColumnRenamed("id", "payment_intent_id")


# --- the payment overview, maintained --------------------------------------------------

OVERVIEW_KEY = "payment_intent_id"


def _replica_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All versions that the upsert stream of ``table`` stored at ``path``."""
    log = read_log(spark, path)
    return spark.createDataFrame([], SCHEMAS[table]).withColumn(BATCH_COL, F.lit(0)) if log is None else log


def refresh_overview(spark: SparkSession, states: dict[str, str], target: str, progress: str, start=OVERVIEW_START) -> int:
    """Bring the keyed overview table at ``target`` up to date and return the number of rows written.

    ``states`` names the folders that the upsert streams of the five tables fill.  The folder
    ``progress`` records which of their batches the overview covers.  Only payments that later
    batches touch are computed again, and only rows that differ are written, as one version, with
    a mark for payments that left the overview.  Progress is recorded last: after a stop in between,
    the next refresh finds the same payments and no difference.
    """
    logs = {t: _replica_log(spark, path, t) for t, path in states.items()}
    newest = {t: batch for t, log in logs.items() if (batch := log.agg(F.max(BATCH_COL)).first()[0]) is not None}
    covered = read_log(spark, progress)
    seen = {} if covered is None else {r.table: r.seen for r in covered.groupBy("table").agg(F.max("seen").alias("seen")).collect()}
    if newest == seen:
        return 0
    stored = read_log(spark, target)
    if seen:
        intents = checkpointed(touched_intents(logs, seen))
        tables = tables_of_intents(logs, intents)
    else:
        tables = {t: current_state(log.drop(BATCH_COL)) for t, log in logs.items()}
    row = F.struct(*OVERVIEW_COLUMNS)
    delta = overview_from(tables, start, sort=False).select(F.col(OVERVIEW_KEY).alias("intent"), row.alias("fresh"))
    version = 0
    if stored is None:
        delta = delta.withColumn("old", F.lit(None).cast(delta.schema["fresh"].dataType))
    else:
        version = stored.agg(F.max(BATCH_COL)).first()[0] + 1
        if seen:
            stored = stored.join(intents.toDF(OVERVIEW_KEY), OVERVIEW_KEY, "left_semi")
        old = newest_rows(stored, OVERVIEW_KEY, "_version", OVERVIEW_COLUMNS + ["_version", "_deleted"]).where("NOT _deleted")
        delta = delta.join(old.select(F.col(OVERVIEW_KEY).alias("intent"), row.alias("old")), "intent", "full")
    changed = delta.where(~F.col("fresh").eqNullSafe(F.col("old"))).select(
        F.coalesce("fresh", "old").alias("row"), F.col("fresh").isNull().alias("_deleted"), F.lit(version).cast("long").alias("_version")
    )
    changed = checkpointed(changed.select("row.*", "_deleted", "_version"))
    written = changed.count()
    if written:
        append_batch(changed, version, target)
    spark.createDataFrame(list(newest.items()), "table string, seen long").coalesce(1).write.mode("append").parquet(progress)
    return written


def read_overview(spark: SparkSession, target: str) -> DataFrame:
    """The maintained overview, one row per intent id, ordered by it."""
    stored = read_keyed(spark, target, OVERVIEW_KEY, "_version", OVERVIEW_COLUMNS + ["_version", "_deleted"])
    if stored is None:
        empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in PAYMENT_TABLES}
        return overview_from(empty)
    return stored.where(~F.col("_deleted")).select(*OVERVIEW_COLUMNS).orderBy(OVERVIEW_KEY)


def maintain_overview(
    spark: SparkSession,
    source: str,
    job: str,
    start=OVERVIEW_START,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the five replica streams into current-state tables, then refresh the payments they touch."""
    states = {}
    for table in PAYMENT_TABLES:
        target, checkpoint = _folders(spark, f"{job}_{table}", source)
        _drain(start_upsert_stream(spark, source, table, target, checkpoint, None, max_files_per_trigger))
        states[table] = target
    overview_target, progress = _folders(spark, f"{job}_overview", source)
    refresh_overview(spark, states, overview_target, progress, start)
    return read_overview(spark, overview_target)


def payment_overview_incremental(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the overview table up to date with newly synced replica rows; resumable at any point."""
    return maintain_overview(spark, source, "overview_incremental", OVERVIEW_START, max_files_per_trigger)


def payment_overview_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The overview kept continuously from the five replica streams (drained here)."""
    return maintain_overview(spark, source, "overview_stream", OVERVIEW_START, max_files_per_trigger)
