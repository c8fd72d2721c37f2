"""Newest row per key, without a window over the whole group.

``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task and sorts it there, so a key holding a third of a table stalls the
job.  The operators here take the maximum of a struct whose leading fields are
the ordering columns instead.  ``max`` is an ordinary aggregate: each map task
keeps one candidate per key before the shuffle, so a hot key costs one row per
task, and the result is exactly the row that sorts last (struct comparison is
field by field, strings in binary order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``key`` value: the row greatest in ``order_by`` (lexicographic).

    ``cols`` are the columns to return (default: all), after the key columns.
    NULL keys form one group, as in SQL ``GROUP BY``.  When the ordering
    columns tie, the remaining columns decide, so the result is deterministic.
    """
    keys = _as_list(key)
    order = list(order_by)
    wanted = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    carried = order + [c for c in df.columns if c not in order and c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in carried])).alias("_latest")
    reduced = df.groupBy(*keys).agg(packed)
    return reduced.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in wanted])


def current_state(df: DataFrame, key: str = "id", version: str = "synced_at") -> DataFrame:
    """Reduce a replica (one row per synced version) to one row per ``key``: the newest version.

    Rows equal in ``key`` and ``version`` are copies of one version, so exact
    copies collapse.  A late-arriving older version never wins.  Columns keep
    their names, order and values.
    """
    others = [c for c in df.columns if c not in (key,)]
    return latest_per_key(df, key, [version], cols=others).select(*df.columns)


def snapshot_as_of(df: DataFrame, as_of, key: str = "id", version: str = "synced_at") -> DataFrame:
    """The table as the replica knew it at instant ``as_of``: :func:`current_state` of versions synced by then."""
    from joinlens.functions.time import utc_instant

    return current_state(df.where(F.col(version) <= F.lit(utc_instant(as_of))), key, version)


def join_latest(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    order_by: Sequence[str],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Left join that attaches at most one row of ``right`` per key: its newest."""
    latest = latest_per_key(right, right_on, order_by, cols)
    return left.join(latest, left[left_on] == latest[right_on], "left").drop(latest[right_on])
