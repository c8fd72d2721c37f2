"""Join diagnostics computed from per-key row counts.

A row-level full outer join explodes on exactly the many-to-many keys an
audit is meant to find, and a hot key puts all of its pairs into one task.
Every audit here therefore counts rows per key on each side first (partial
aggregation happens before the shuffle, so a hot key costs one row per map
task), full-joins the two count tables (one row per key, no skew), and derives
all join sizes by arithmetic:

    matched     = sum of l*r over keys on both sides
    left_only   = sum of l over non-null keys only on the left (right likewise)
    unclassified = rows whose key is null: they match nothing and get no label

Both count tables are hash-partitioned by the key, so the full join reuses
their partitioning and adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinlens.functions.numeric import percentage

_LK, _RK, _L, _R = "_lk", "_rk", "_l", "_r"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def paired_key_counts(
    left: DataFrame,
    right: DataFrame,
    left_on,
    right_on,
    by: Sequence[str] = (),
) -> DataFrame:
    """Full join of ``count(*)`` per key of each side: ``[by..., _lk, _l, _rk, _r]``.

    ``by`` are extra grouping columns present on both sides (for example a
    month); they must be equal for keys to pair.  A NULL key forms its own
    group on each side and pairs with nothing.
    """
    lc = left.groupBy(*[F.col(b).alias(f"_lb_{b}") for b in by], _col(left_on).alias(_LK)).agg(
        F.count(F.lit(1)).alias(_L)
    )
    rc = right.groupBy(*[F.col(b).alias(f"_rb_{b}") for b in by], _col(right_on).alias(_RK)).agg(
        F.count(F.lit(1)).alias(_R)
    )
    cond = F.col(_LK) == F.col(_RK)
    for b in by:
        cond = cond & (F.col(f"_lb_{b}") == F.col(f"_rb_{b}"))
    joined = lc.join(rc, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_lb_{b}"), F.col(f"_rb_{b}")).alias(b) for b in by],
        _LK,
        _L,
        _RK,
        _R,
    )


def _both() -> Column:
    return F.col(_LK).isNotNull() & F.col(_RK).isNotNull()


def _sum0(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("long")


def _class_aggregates(left_name: str, right_name: str) -> list[Column]:
    lk, rk, l, r = F.col(_LK), F.col(_RK), F.col(_L), F.col(_R)
    matched = _sum0(F.when(_both(), l * r))
    left_only = _sum0(F.when(lk.isNotNull() & rk.isNull(), l))
    right_only = _sum0(F.when(rk.isNotNull() & lk.isNull(), r))
    unclassified = _sum0(F.when(lk.isNull() & l.isNotNull(), l)) + _sum0(
        F.when(rk.isNull() & r.isNotNull(), r)
    )
    return [
        matched.alias("matched_records"),
        left_only.alias(f"{left_name}_only_records"),
        right_only.alias(f"{right_name}_only_records"),
        unclassified.alias("_unclassified"),
        _sum0(l).alias(f"total_{left_name}_rows"),
        _sum0(r).alias(f"total_{right_name}_rows"),
    ]


def audit_columns(left_name: str, right_name: str) -> list[Column]:
    m = F.col("matched_records")
    lo = F.col(f"{left_name}_only_records")
    ro = F.col(f"{right_name}_only_records")
    total = (m + lo + ro + F.col("_unclassified")).cast("long")
    return [
        m.alias("inner_join_count"),
        (m + lo).cast("long").alias("left_join_count"),
        (m + ro).cast("long").alias("right_join_count"),
        m.alias("matched_records"),
        lo.alias(f"{left_name}_only_records"),
        ro.alias(f"{right_name}_only_records"),
        total.alias("total_rows_considered"),
        percentage(m, total).alias("matched_percentage"),
        percentage(lo, total).alias(f"{left_name}_only_percentage"),
        percentage(ro, total).alias(f"{right_name}_only_percentage"),
        F.col(f"total_{left_name}_rows"),
        F.col(f"total_{right_name}_rows"),
    ]


def join_audit(
    left: DataFrame,
    right: DataFrame,
    left_on,
    right_on,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """One row describing the full outer join of ``left`` and ``right`` on one key.

    Columns: inner/left/right join counts, matched and one-sided rows, all rows
    of the join, the three percentages (NULL when the join is empty) and both
    input sizes.  Rows with a NULL key fall in no class: they count in
    ``total_rows_considered`` only, so the percentages may sum to less than 100
    and ``left_join_count`` excludes them (see :func:`join_cardinality` for
    true join sizes).  Exactly one row is returned, even for empty inputs.
    """
    counts = paired_key_counts(left, right, left_on, right_on)
    return counts.agg(*_class_aggregates(left_name, right_name)).select(
        *audit_columns(left_name, right_name)
    )


def join_audit_by(
    left: DataFrame,
    right: DataFrame,
    left_on,
    right_on,
    by: str,
    periods: DataFrame,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """:func:`join_audit` computed separately for each value of column ``by``.

    ``periods`` lists every value of ``by`` to report (one column named ``by``),
    so periods without rows still appear, with zero counts and NULL
    percentages.  Both inputs are scanned once; keys pair only within a period.
    """
    counts = paired_key_counts(left, right, left_on, right_on, by=[by])
    per_period = counts.groupBy(by).agg(*_class_aggregates(left_name, right_name))
    filled = periods.join(per_period, by, "left").select(
        by,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in per_period.columns
            if c != by
        ],
    )
    return filled.select(by, *audit_columns(left_name, right_name))


def replicate_rows(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, spreading large counts over many tasks.

    A count is first cut into chunks of at most ``chunk_rows``; the chunk rows
    are hash-partitioned, then each chunk is expanded.  A key that needs
    millions of output rows therefore does not land in a single task.
    """
    n = F.col(count_col).cast("long")
    chunked = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk_rows)).cast("long")))
    )
    sized = chunked.withColumn("_size", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * chunk_rows))
    spread = sized.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk"))
    expanded = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return expanded.drop("_chunk", "_size", "_i", count_col)


def join_row_classes(
    left: DataFrame,
    right: DataFrame,
    left_on,
    right_on,
    left_key_name: str,
    right_key_name: str,
    left_label: str,
    right_label: str,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Every row of the full outer join, reduced to both keys and a match class.

    The class is ``'matched'`` when both keys are present, ``left_label`` or
    ``right_label`` for one-sided rows, and NULL when the only key is NULL.
    The rows are generated from per-key counts (a key on ``a`` left rows and
    ``b`` right rows yields ``a*b`` matched rows) instead of joining the raw
    rows, so a hot key never funnels its pairs through one task.
    """
    counts = paired_key_counts(left, right, left_on, right_on)
    lk, rk, l, r = F.col(_LK), F.col(_RK), F.col(_L), F.col(_R)
    classes = counts.select(
        F.when(lk.isNotNull(), lk).alias(left_key_name),
        F.when(rk.isNotNull(), rk).alias(right_key_name),
        F.when(_both(), F.lit("matched"))
        .when(lk.isNotNull(), F.lit(left_label))
        .when(rk.isNotNull(), F.lit(right_label))
        .alias("record_type"),
        F.when(_both(), l * r)
        .when(lk.isNotNull(), l)
        .when(rk.isNotNull(), r)
        .otherwise(F.coalesce(l, F.lit(0)) + F.coalesce(r, F.lit(0)))
        .alias("_n"),
    )
    return replicate_rows(classes, "_n", chunk_rows)


def join_cardinality(left: DataFrame, right: DataFrame, left_on, right_on) -> DataFrame:
    """Whether matched keys relate 1:1, 1:N, N:1 or N:M, with true join sizes.

    Columns: cardinality (``'none'`` when no key matches), matched_keys,
    max_left_per_key and max_right_per_key over matched keys, rows with a NULL
    key on each side, and the real inner, left, right and full join sizes
    (unmatched and NULL-key rows included).
    """
    return _cardinality(paired_key_counts(left, right, left_on, right_on))


def _cardinality(counts: DataFrame) -> DataFrame:
    lk, rk, l, r = F.col(_LK), F.col(_RK), F.col(_L), F.col(_R)
    both = _both()
    agg = counts.agg(
        F.count_if(both).cast("long").alias("matched_keys"),
        F.max(F.when(both, l)).cast("long").alias("max_left_per_key"),
        F.max(F.when(both, r)).cast("long").alias("max_right_per_key"),
        _sum0(F.when(lk.isNull() & l.isNotNull(), l)).alias("left_null_rows"),
        _sum0(F.when(rk.isNull() & r.isNotNull(), r)).alias("right_null_rows"),
        _sum0(F.when(both, l * r)).alias("inner_join_size"),
        _sum0(F.when(~both & l.isNotNull(), l)).alias("_left_unmatched"),
        _sum0(F.when(~both & r.isNotNull(), r)).alias("_right_unmatched"),
    )
    ml, mr = F.col("max_left_per_key"), F.col("max_right_per_key")
    card = (
        F.when(F.col("matched_keys") == 0, F.lit("none"))
        .when((ml == 1) & (mr == 1), F.lit("1:1"))
        .when((ml > 1) & (mr == 1), F.lit("N:1"))
        .when((ml == 1) & (mr > 1), F.lit("1:N"))
        .otherwise(F.lit("N:M"))
    )
    inner = F.col("inner_join_size")
    return agg.select(
        card.alias("cardinality"),
        "matched_keys",
        "max_left_per_key",
        "max_right_per_key",
        "left_null_rows",
        "right_null_rows",
        "inner_join_size",
        (inner + F.col("_left_unmatched")).cast("long").alias("left_join_size"),
        (inner + F.col("_right_unmatched")).cast("long").alias("right_join_size"),
        (inner + F.col("_left_unmatched") + F.col("_right_unmatched")).cast("long").alias("full_join_size"),
    )
