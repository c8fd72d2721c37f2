"""Which keys fan out, and into which rows.

:func:`fanout_details` groups child rows by their parent key, keeps groups of
at least ``min_count`` rows, nests each group's rows in one array cell and
adds the parent's own fields.  The array of a key is, by definition, built in
one task; the count is computed in the same aggregate, and partial
aggregation merges per-task arrays instead of shuffling single rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinlens.operators.reshape import nested_rows


def fanout_details(
    child: DataFrame,
    parent: DataFrame,
    child_on: str,
    parent_on: str,
    key_name: str,
    count_name: str,
    details_name: str,
    detail_fields: Sequence[str],
    parent_fields: Mapping[str, str],
    order_by: Sequence[str] = ("created", "id"),
    min_count: int = 2,
    sort: bool = True,
) -> DataFrame:
    """Keys with at least ``min_count`` child rows, their rows nested, parent fields attached.

    * NULL child keys form one group, which matches no parent.
    * ``parent_fields`` maps output column -> parent column; a parent key on
      ``k`` rows yields ``k`` output rows, an unmatched group one row of NULLs.
    * With ``sort``, rows come largest group first, then key ascending with
      NULL first.
    """
    groups = (
        child.groupBy(F.col(child_on).alias(key_name))
        .agg(
            F.count(F.lit(1)).alias(count_name),
            nested_rows(order_by, detail_fields).alias(details_name),
        )
        .where(F.col(count_name) >= min_count)
    )
    parents = parent.select(
        F.col(parent_on).alias("_parent_key"), *[F.col(src).alias(out) for out, src in parent_fields.items()]
    )
    joined = groups.join(parents, groups[key_name] == parents["_parent_key"], "left").select(
        key_name, count_name, details_name, *parent_fields.keys()
    )
    if sort:
        joined = joined.orderBy(F.col(count_name).desc(), F.col(key_name).asc_nulls_first())
    return joined


def numbered_in_groups(rows: DataFrame, key: str, created: str, order_by: Sequence[str]) -> DataFrame:
    """``rows`` with ``group_rows``, the rows of their ``key``, and ``position``, their place among them from 1.

    Places are counted within each hour of ``created`` and moved on by the rows of earlier hours, so
    a key with very many rows is numbered by many tasks.  NULL keys are one group.
    """
    placed = rows.withColumn("_hour", F.floor(F.unix_seconds(created) / 3600))
    hours = placed.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_key")
    before = group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_key", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("group_rows"))
    inside = F.row_number().over(Window.partitionBy(key, "_hour").orderBy(*order_by))
    placed = placed.withColumn("_inside", inside)
    same = placed[key].eqNullSafe(hours["_key"]) & placed["_hour"].eqNullSafe(hours["_of"])
    return placed.join(hours, same).withColumn("position", (F.col("_before") + F.col("_inside")).cast("int")).drop(
        "_hour", "_key", "_of", "_before", "_inside"
    )


def fanout_histogram(child_keys: DataFrame, parent_keys: DataFrame, key: str = "k") -> DataFrame:
    """How many keys have 0, 1, 2, ... child rows, and how many rows they hold.

    ``child_keys`` has one row per child row, ``parent_keys`` one row per parent
    row, both with column ``key``.  Keys are the non-null values of either;
    NULL child keys are not counted.
    """
    per_key = (
        child_keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    )
    parents = parent_keys.where(F.col(key).isNotNull()).select(key).distinct()
    all_keys = per_key.join(parents, key, "full").select(F.coalesce(F.col("_c"), F.lit(0)).alias("c"))
    return all_keys.groupBy("c").agg(F.count(F.lit(1)).alias("keys")).select(
        F.col("c").cast("long").alias("charges_per_key"),
        F.col("keys").cast("long"),
        (F.col("c") * F.col("keys")).cast("long").alias("charge_rows"),
    )
