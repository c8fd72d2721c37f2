"""Ledger rows whose fee is unusual for their type, currency and amount.

Fees follow a schedule per ledger row type and currency (a rate plus a fixed
part, a flat fee, a cap, or nothing), so the expected fee of a row is read
from rows like it rather than from a global formula:

1. Rows are grouped by type, normalised currency and an amount band (sign
   and power of two of the amount).  A first schedule per band is the line
   through the approximate lower and upper quartile points of amounts and
   fees, anchored at the medians; quartiles ignore up to a quarter of odd
   rows, so anomalies cannot bend it far.
2. Rows within a few median deviations of that first line are the inliers;
   a least-squares line through them per band (``regr_slope`` and
   ``regr_intercept``) is the schedule a row is measured against.  Bands with
   too few rows use the line of their whole type and currency instead.
3. The deviation of each row from its expected fee is scaled by the median
   absolute deviation of its type and currency; a row is flagged when it lies
   beyond several such deviations and beyond rounding (two minor units or
   one percent of the expected fee).

Every step is an aggregate with map-side combine (``percentile_approx`` keeps
a bounded sketch per group), so a type and currency holding most of the ledger
costs no more than any other.  The current ledger is checkpointed once and
every profile is computed from it; each profile (one row per band or per type
and currency) is checkpointed, counted, and broadcast only when its measured
row count is under a bound, so joining it back never shuffles the ledger by
its few hot type and currency values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.functions.text import normalized_code
from joinlens.plans.common import broadcast_if_small
from joinlens.plans.reports.queries import current

# Rows at which a band's own fit counts as much as that of its whole type and currency.
EVEN_ROWS = 5
# Rows further than this many median deviations from the first estimate do not shape the schedule.
INLIER_SPREAD = 5.0
# Deviation, in robust standard deviations, beyond which a fee is unusual.
DEVIATIONS = 6.0
# Rounding allowance: absolute (minor units) and relative to the expected fee.
ABS_TOLERANCE = 2.0
REL_TOLERANCE = 0.01
# Scale turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826
# Rank error 1/1000: the first estimate only needs to separate inliers, and the
# least-squares refit sets the schedule; a coarser sketch keeps each group's
# aggregation buffer small when a task sees thousands of bands.
PERCENTILE_ACCURACY = 1000

GROUP = ("type", "currency")


def amount_band(amount: Column) -> Column:
    """Sign times (1 + floor(log2 |amount|)); 0 for a zero amount, NULL for a NULL amount."""
    magnitude = F.floor(F.log2(F.abs(amount).cast("double"))) + F.lit(1)
    return F.when(amount == 0, F.lit(0)).otherwise(F.signum(amount).cast("int") * magnitude.cast("int"))


def _q(col: str, p: float) -> Column:
    return F.percentile_approx(F.col(col).cast("double"), p, PERCENTILE_ACCURACY)


def _quartile_fit(prefix: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        _q("amount", 0.25).alias(f"{prefix}x25"),
        _q("amount", 0.5).alias(f"{prefix}x50"),
        _q("amount", 0.75).alias(f"{prefix}x75"),
        _q("fee", 0.25).alias(f"{prefix}y25"),
        _q("fee", 0.5).alias(f"{prefix}y50"),
        _q("fee", 0.75).alias(f"{prefix}y75"),
    ]


def _quartile_line(prefix: str, amount: Column) -> Column:
    dx = F.col(f"{prefix}x75") - F.col(f"{prefix}x25")
    slope = F.when(dx > 0, (F.col(f"{prefix}y75") - F.col(f"{prefix}y25")) / dx).otherwise(F.lit(0.0))
    return F.col(f"{prefix}y50") + slope * (amount.cast("double") - F.col(f"{prefix}x50"))


def _least_squares_fit(prefix: str) -> list[Column]:
    y, x = F.col("fee").cast("double"), F.col("amount").cast("double")
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.regr_slope(y, x).alias(f"{prefix}slope"),
        F.regr_intercept(y, x).alias(f"{prefix}intercept"),
        F.avg(y).alias(f"{prefix}mean"),
    ]


def _least_squares_line(prefix: str, amount: Column) -> Column:
    slope = F.col(f"{prefix}slope")
    line = F.col(f"{prefix}intercept") + slope * amount.cast("double")
    return F.when(slope.isNotNull(), line).otherwise(F.col(f"{prefix}mean"))


def _with_fit(rows: DataFrame, fit_rows: DataFrame, aggregates, line, name: str) -> DataFrame:
    """``rows`` with column ``name``: the fee its band's fit expects, blended with its type and currency's the fewer rows the band has."""
    band_keys = (*GROUP, "band")
    bands = broadcast_if_small(
        fit_rows.groupBy(*[F.col(k).alias(f"b_{k}") for k in band_keys]).agg(*aggregates("b_"))
    )
    groups = broadcast_if_small(
        fit_rows.groupBy(*[F.col(k).alias(f"g_{k}") for k in GROUP]).agg(*aggregates("g_"))
    )

    def on(keys, prefix: str) -> Column:
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
            cond = c if cond is None else cond & c
        return cond

    joined = rows.join(bands, on(band_keys, "b_"), "left").join(groups, on(GROUP, "g_"), "left")
    own = F.pow(F.coalesce(F.col("b_rows"), F.lit(0)) / EVEN_ROWS, F.lit(3))
    band, group = line("b_", F.col("amount")), line("g_", F.col("amount"))
    expected = F.coalesce((own * band + group) / (own + 1), group)
    return joined.withColumn(name, expected).drop(*[c for c in joined.columns if c.startswith(("b_", "g_"))])


def _group_median_abs(rows: DataFrame, col: str, name: str) -> DataFrame:
    """``rows`` with the median of ``|col|`` over its type and currency as column ``name``."""
    spread = broadcast_if_small(
        rows.where(F.col(col).isNotNull())
        .groupBy(*[F.col(k).alias(f"_s_{k}") for k in GROUP])
        .agg(F.percentile_approx(F.abs(F.col(col)), 0.5, PERCENTILE_ACCURACY).alias(name))
    )
    cond = None
    for k in GROUP:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(spread, cond, "left").drop(*[f"_s_{k}" for k in GROUP])


def expected_fees(ledger: DataFrame) -> DataFrame:
    """Ledger rows (``id, type, currency, amount, fee, ...``) with ``expected_fee`` from their band's schedule.

    A quartile line gives a first, outlier-proof estimate; rows far from it
    (beyond ``INLIER_SPREAD`` median deviations of their type and currency)
    are left out, and a least-squares line through the rest is the schedule.
    """
    rows = ledger.withColumn("currency", normalized_code("currency")).withColumn("band", amount_band(F.col("amount")))
    fee_known = F.col("fee").isNotNull() & F.col("amount").isNotNull()
    first = _with_fit(rows, rows.where(fee_known), _quartile_fit, _quartile_line, "_first")
    first = first.withColumn("_first_dev", F.col("fee").cast("double") - F.col("_first"))
    first = _group_median_abs(first, "_first_dev", "_first_mad")
    inliers = first.where(
        fee_known
        & (F.abs(F.col("_first_dev")) <= F.lit(INLIER_SPREAD) * F.col("_first_mad") + F.lit(ABS_TOLERANCE))
    )
    fitted = _with_fit(rows, inliers, _least_squares_fit, _least_squares_line, "expected_fee")
    return fitted


def flag_fee_anomalies(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its expected fee, deviation, tolerance and ``is_anomaly``."""
    rows = expected_fees(ledger).withColumn("fee_deviation", F.col("fee").cast("double") - F.col("expected_fee"))
    joined = _group_median_abs(rows, "fee_deviation", "_mad")
    tolerance = F.greatest(
        F.lit(ABS_TOLERANCE),
        F.lit(REL_TOLERANCE) * F.abs(F.col("expected_fee")),
        F.lit(DEVIATIONS * MAD_TO_SIGMA) * F.coalesce(F.col("_mad"), F.lit(0.0)),
    )
    return joined.withColumn("tolerance", tolerance).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("fee_deviation")) > F.col("tolerance"), F.lit(False))
    ).drop("_mad")


def ledger_fee_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Current ledger rows with expected fee, deviation, tolerance and whether the fee is unusual."""
    ledger = checkpointed(current(spark, source, "balance_transaction", ["source", "type", "currency", "amount", "fee"]))
    flagged = flag_fee_anomalies(ledger)
    return flagged.select(
        F.col("id").alias("ledger_id"),
        "source",
        "type",
        "currency",
        "amount",
        "fee",
        F.round("expected_fee", 2).alias("expected_fee"),
        F.round("fee_deviation", 2).alias("fee_deviation"),
        F.round("tolerance", 2).alias("tolerance"),
        "is_anomaly",
    )
