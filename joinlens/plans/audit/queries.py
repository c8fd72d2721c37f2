"""Join audits between the payment tables.

Each report reads the tables it needs with their declared schemas, applies
the audit window to each table's own ``created`` (so a pair straddling a
bound looks unmatched, by design) and hands the windowed key columns to the
generic operators in :mod:`joinlens.operators.audit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.functions.time import in_window, month_starts, utc_date
from joinlens.operators import audit as ops
from joinlens.operators.fanout import fanout_histogram as histogram
from joinlens.plans.common import AUDIT_END, AUDIT_START
from joinlens.sources.tables import read_table

# (left table, left key, left label, right table, right key, right label) of each audited pair.
AUDITED_PAIRS = {
    "charge_intent": ("charge", "payment_intent_id", "charges", "payment_intent", "id", "pi"),
    "refund_charge": ("refund", "charge_id", "refunds", "charge", "id", "charges"),
    "dispute_charge": ("dispute", "charge_id", "disputes", "charge", "id", "charges"),
    "ledger_charge": ("balance_transaction", "source", "ledger", "charge", "id", "charges"),
    "charge_ledger_id": ("charge", "balance_transaction_id", "charges", "balance_transaction", "id", "ledger"),
    "refund_intent": ("refund", "payment_intent_id", "refunds", "payment_intent", "id", "pi"),
}

# Declared relationships between the replica tables: (left table, left key, right table, right key).
RELATIONSHIPS = {
    "charge_to_intent": ("charge", "payment_intent_id", "payment_intent", "id"),
    "refund_to_charge": ("refund", "charge_id", "charge", "id"),
    "dispute_to_charge": ("dispute", "charge_id", "charge", "id"),
    "ledger_to_charge": ("balance_transaction", "source", "charge", "id"),
    "charge_to_ledger": ("charge", "balance_transaction_id", "balance_transaction", "id"),
}


def windowed(spark: SparkSession, source: str, table: str, start, end) -> DataFrame:
    return read_table(spark, source, table).where(in_window("created", start, end))


def audit_pair(spark: SparkSession, source: str, pair: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """:func:`joinlens.operators.audit.join_audit` on one of :data:`AUDITED_PAIRS`."""
    lt, lk, ln, rt, rk, rn = AUDITED_PAIRS[pair]
    left = windowed(spark, source, lt, start, end)
    right = windowed(spark, source, rt, start, end)
    return ops.join_audit(left, right, lk, rk, ln, rn)


def join_audit(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How windowed charges match windowed payment intents on the intent id (one row)."""
    return audit_pair(spark, source, "charge_intent", start, end)


def join_audit_refund_charge(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How windowed refunds match windowed charges on the charge id (one row)."""
    return audit_pair(spark, source, "refund_charge", start, end)


def join_audit_dispute_charge(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How windowed disputes match windowed charges on the charge id (one row)."""
    return audit_pair(spark, source, "dispute_charge", start, end)


def join_audit_ledger_charge(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How windowed ledger rows match windowed charges through the ledger ``source`` (one row)."""
    return audit_pair(spark, source, "ledger_charge", start, end)


def join_audit_charge_ledger_id(
    spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END
) -> DataFrame:
    """How windowed charges match windowed ledger rows through the charge's ledger reference (one row)."""
    return audit_pair(spark, source, "charge_ledger_id", start, end)


def join_audit_refund_intent(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How windowed refunds match windowed payment intents through the refund's own intent reference (one row)."""
    return audit_pair(spark, source, "refund_intent", start, end)


def _month_label(ts) -> F.Column:
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def join_audit_by_month(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """The charge-to-intent audit per UTC calendar month of the window, every month present.

    Each table is scanned once; rows are tagged with their month and keys pair
    only within a month, so a charge and its intent created in different
    months count as one-sided in both.
    """
    months = [m.strftime("%Y-%m") for m in month_starts(start, end)]
    periods = spark.createDataFrame([(m,) for m in months], "month string")
    charges = windowed(spark, source, "charge", start, end).withColumn("month", _month_label("created"))
    intents = windowed(spark, source, "payment_intent", start, end).withColumn("month", _month_label("created"))
    audit = ops.join_audit_by(charges, intents, "payment_intent_id", "id", "month", periods, "charges", "pi")
    return audit.orderBy("month")


def join_cardinality(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Whether windowed charges relate to windowed intents 1:1, 1:N, N:1 or N:M, with true join sizes."""
    charges = windowed(spark, source, "charge", start, end)
    intents = windowed(spark, source, "payment_intent", start, end)
    return ops.join_cardinality(charges, intents, "payment_intent_id", "id")


def relationship_cardinality_report(spark: SparkSession, source: str) -> DataFrame:
    """:func:`join_cardinality` for every declared relationship, over all rows, one row each."""
    rows = []
    for name, (lt, lk, rt, rk) in RELATIONSHIPS.items():
        left = read_table(spark, source, lt)
        right = read_table(spark, source, rt)
        rows.append(ops.join_cardinality(left, right, lk, rk).select(F.lit(name).alias("relationship"), "*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def join_row_classes(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Every row of the windowed charge-to-intent full outer join: both keys and its match class."""
    charges = windowed(spark, source, "charge", start, end)
    intents = windowed(spark, source, "payment_intent", start, end)
    return ops.join_row_classes(
        charges, intents, "payment_intent_id", "id", "charge_pi_id", "pi_id", "charges_only", "pi_only"
    )


def charges_per_intent(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Windowed charge rows per payment intent id; NULL is one group."""
    charges = windowed(spark, source, "charge", start, end)
    return charges.groupBy("payment_intent_id").agg(F.count(F.lit(1)).alias("charge_count"))


def fanout_histogram(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """How many intent keys have 0, 1, 2, ... windowed charges, and the rows they hold."""
    charges = windowed(spark, source, "charge", start, end).select(F.col("payment_intent_id").alias("k"))
    intents = windowed(spark, source, "payment_intent", start, end).select(F.col("id").alias("k"))
    return histogram(charges, intents, "k")


def top_fanout_intents(spark: SparkSession, source: str, top: int = 100) -> DataFrame:
    """The ``top`` intent ids with the most charge rows (all time), ranked 1..n, ties by id."""
    charges = read_table(spark, source, "charge").where(F.col("payment_intent_id").isNotNull())
    counts = charges.groupBy("payment_intent_id").agg(F.count(F.lit(1)).alias("charge_count"))
    order = [F.col("charge_count").desc(), F.col("payment_intent_id").asc()]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "payment_intent_id", "charge_count").orderBy("rank")


# Join key columns checked for skew: (table, column).
HOT_KEY_COLUMNS = (
    ("payment_intent", "customer"),
    ("charge", "payment_intent_id"),
    ("charge", "customer"),
    ("balance_transaction", "source"),
    ("refund", "charge_id"),
    ("dispute", "charge_id"),
)


def hot_key_report(spark: SparkSession, source: str) -> DataFrame:
    """The heaviest value of each join key column and the share of non-null rows it holds.

    Each table is scanned once: its key columns are stacked into
    ``(column_name, value)`` rows, counted per value (partial aggregation
    first), then reduced to the top value with ``min(struct(-rows, value))``,
    which breaks ties toward the smallest value.
    """
    tables: dict[str, list[str]] = {}
    for t, c in HOT_KEY_COLUMNS:
        tables.setdefault(t, []).append(c)
    stacked = None
    for t, cols in tables.items():
        df = read_table(spark, source, t)
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        )
        part = df.select(F.lit(t).alias("table_name"), pairs.alias("p")).select("table_name", "p.*")
        stacked = part if stacked is None else stacked.unionByName(part)
    per_value = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    top = F.min(F.when(v.isNotNull(), F.struct((-n).alias("neg_rows"), v.alias("value"))))
    summary = per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).cast("long").alias("nonnull_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("null_rows"),
        top.alias("top"),
    )
    top_rows = F.coalesce(-F.col("top.neg_rows"), F.lit(0)).cast("long")
    return summary.select(
        "table_name",
        "column_name",
        "nonnull_rows",
        "null_rows",
        F.col("top.value").alias("top_value"),
        top_rows.alias("top_rows"),
        F.try_divide(top_rows.cast("double"), F.nullif(F.col("nonnull_rows"), F.lit(0))).alias("top_share"),
    )


def window_straddle_pairs(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Charge/intent pairs matching on the intent id with exactly one side inside the window.

    Written as two inner joins, each with one side restricted to the window and
    the other to outside it, so both filters reach the scans and neither join
    sees rows that cannot qualify.  A null ``created`` is outside the window.
    """
    charges = read_table(spark, source, "charge").select(F.col("id").alias("charge_id"), "payment_intent_id", "created")
    intents = read_table(spark, source, "payment_intent").select(F.col("id").alias("payment_intent_id"), "created")
    inside = in_window("created", start, end)
    outside = F.col("created").isNull() | ~inside

    def pairs(c: DataFrame, p: DataFrame, label: str) -> DataFrame:
        joined = c.withColumnRenamed("created", "charge_created").join(p.withColumnRenamed("created", "pi_created"), "payment_intent_id")
        return joined.select("charge_id", "payment_intent_id", "charge_created", "pi_created", F.lit(label).alias("side_in_window"))

    return pairs(charges.where(inside), intents.where(outside), "charge").union(pairs(charges.where(outside), intents.where(inside), "intent"))


def approx_key_overlap(spark: SparkSession, source: str, start=AUDIT_START, end=AUDIT_END, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct intent ids among windowed charges, windowed intents, and shared by both.

    One HLL sketch per side (fixed memory, merged across tasks); the union of
    the two sketches gives the shared count by inclusion-exclusion:
    shared = charge + intent - union.
    """
    c = windowed(spark, source, "charge", start, end).where(F.col("payment_intent_id").isNotNull())
    p = windowed(spark, source, "payment_intent", start, end).where(F.col("id").isNotNull())
    cs = c.agg(F.hll_sketch_agg("payment_intent_id", lg_config_k).alias("sk"))
    ps = p.agg(F.hll_sketch_agg("id", lg_config_k).alias("sk"))
    charge_keys = F.hll_sketch_estimate(cs.select("sk").scalar())
    intent_keys = F.hll_sketch_estimate(ps.select("sk").scalar())
    union = F.hll_sketch_estimate(F.hll_union(cs.select("sk").scalar(), ps.select("sk").scalar()))
    shared = F.greatest(F.lit(0), charge_keys + intent_keys - union)
    return spark.range(1).select(
        charge_keys.cast("long").alias("charge_keys"),
        intent_keys.cast("long").alias("intent_keys"),
        F.least(shared, charge_keys, intent_keys).cast("long").alias("shared_keys"),
    )
