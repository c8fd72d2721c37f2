"""Nest, unnest and pivot with built-in aggregates.

``GroupedData.pivot`` pivots on values of one column and, without an explicit
value list, runs an extra job to find them.  Buckets here are arbitrary
predicates (one is a negation), so :func:`conditional_pivot` spells each cell
as ``max(CASE WHEN bucket THEN value END)`` in a single aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_aggregates(
    buckets: Mapping[str, Column],
    values: Mapping[str, str],
    agg=F.max,
) -> list[Column]:
    """``agg(CASE WHEN bucket THEN value END)`` for every bucket and value.

    ``buckets`` maps an output prefix to a predicate; ``values`` maps an output
    suffix to an input column.  The cell is named ``prefix + suffix``.  Each
    cell is aggregated on its own, so one output row may combine fields of
    different input rows; that is the intended, column-by-column semantics.
    """
    return [
        agg(F.when(pred, F.col(src))).alias(prefix + suffix)
        for prefix, pred in buckets.items()
        for suffix, src in values.items()
    ]


def conditional_pivot(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Mapping[str, Column],
    values: Mapping[str, str],
) -> DataFrame:
    """Group by ``keys`` and spread ``values`` over predicate-defined ``buckets``."""
    return df.groupBy(*keys).agg(*conditional_aggregates(buckets, values))


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Undo a fan-out: group by ``keys`` and keep ``max`` of each of ``cols``."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def nested_rows(order_by: Sequence[str], fields: Sequence[str]) -> Column:
    """Aggregate: the group's rows as ``array<struct<fields>>`` ordered by ``order_by``.

    The struct is built with the ordering columns first so that ``sort_array``
    orders by them, then rebuilt with exactly ``fields`` in their order.
    """
    carried = list(order_by) + [f for f in fields if f not in order_by]
    collected = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in carried])))
    return F.transform(collected, lambda e: F.struct(*[e[f].alias(f) for f in fields]))


def nest_details(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order_by: Sequence[str],
    count_name: str = "n",
    details_name: str = "details",
) -> DataFrame:
    """One row per group: its row count and its rows nested as an ordered array of structs."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), nested_rows(order_by, fields).alias(details_name)
    )


def unnest_details(
    df: DataFrame,
    array_col: str,
    position_name: str = "position",
    field_names: Mapping[str, str] | None = None,
    before: Sequence[str] | None = None,
    after: Sequence[str] | None = None,
) -> DataFrame:
    """One row per array element, numbered from 1, fields flattened.

    ``field_names`` renames struct fields (field -> output column); ``before``
    and ``after`` are the other columns to keep, placed around the element.
    """
    others = [c for c in df.columns if c != array_col]
    before = list(before) if before is not None else others
    after = list(after) if after is not None else []
    exploded = df.select(*before, *after, F.posexplode(array_col).alias("_pos", "_el"))
    struct_fields = df.schema[array_col].dataType.elementType.fieldNames()
    names = field_names or {f: f for f in struct_fields}
    return exploded.select(
        *before,
        (F.col("_pos") + 1).cast("int").alias(position_name),
        *[F.col(f"_el.{f}").alias(out) for f, out in names.items()],
        *after,
    )
