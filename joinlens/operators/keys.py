"""Smallest sets of columns that identify a row.

Sets are taken level by level, one column, then two, and so on; a set that holds an identifying one is
never looked at.  Most others are ruled out inside the tasks that read the table: two different rows that
agree in all columns of a set are proof, and neighbouring rows usually have them.  Only sets without such proof are counted
over the whole table, all of a level in one scan, by hashes of 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digests(rows: DataFrame) -> DataFrame:
    """Two hashes ``a0, b0, a1, ...`` and ``null0, ...`` of each column of ``rows``; a null has a hash of its own."""
    cells = [F.col(f"`{c}`") for c in rows.columns]
    return rows.select(
        *(F.xxhash64(F.lit(seed), c.isNull(), c).alias(f"{name}{i}") for i, c in enumerate(cells) for seed, name in ((1, "a"), (2, "b"))),
        *(c.isNull().alias(f"null{i}") for i, c in enumerate(cells)),
    )


def _digest(columns: Iterable[int], name: str) -> Column:
    """Half (``a`` or ``b``) of the 128 bits that rows share if they agree in ``columns``."""
    return F.xxhash64(*(f"{name}{i}" for i in columns))


def agreeing_rows(cells: np.ndarray, columns: Sequence[int]) -> bool:
    """Whether two rows of ``cells`` are equal in all ``columns``."""
    mixed = np.zeros(len(cells), np.int64)
    for c in columns:
        mixed = mixed * np.int64(0x9E3779B97F4A7C1) + cells[:, c]
    order = np.argsort(mixed)
    near = np.flatnonzero(np.diff(mixed[order]) == 0)
    part = cells[:, list(columns)]
    return bool((part[order[near]] == part[order[near + 1]]).all(1).any())


def ruled_out(digests: DataFrame, sets: list[tuple[int, ...]]) -> set[tuple[int, ...]]:
    """Those of ``sets`` for which some batch of rows holds two different ones that agree."""
    width = 1 + max(map(max, sets))

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = dict(enumerate(sets))
        for batch in batches:
            cells = np.column_stack([c.to_numpy() for c in batch.columns])
            cells = cells[np.unique(cells @ np.random.default_rng(0).integers(1 << 62, size=width), return_index=True)[1]]
            left = {i: s for i, s in left.items() if not agreeing_rows(cells, s)}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(set(range(len(sets))) - set(left)), pa.int32())], ["i"])

    return {sets[r.i] for r in digests.select(*(f"a{i}" for i in range(width))).mapInArrow(found, "i int").distinct().collect()}


def smallest_keys(rows: DataFrame, max_columns: int = 3) -> list[tuple[tuple[str, ...], int]]:
    """The sets of up to ``max_columns`` columns that identify a row while no smaller set within them does.

    Exact copies count as one row.  Each set comes sorted, with the number of rows that have a null in it.  A table of one row or none
    is identified by every column.
    """
    names = sorted(rows.columns)
    digests = _digests(rows.select(*(F.col(f"`{c}`") for c in names)))
    sets = [s for k in range(1, max_columns + 1) for s in combinations(range(len(names)), k)]
    out = ruled_out(digests, sets)
    keys: list[tuple[tuple[int, ...], int]] = []
    for size in range(1, max_columns + 1):
        tried = [s for s in sets if len(s) == size and s not in out and not any(set(k) <= set(s) for k, _ in keys)]
        if not tried:
            continue
        has_null = [reduce(Column.__or__, (F.col(f"null{i}") for i in s)) for s in tried]
        entries = [
            F.struct(F.lit(i).alias("i"), _digest(s, "a").alias("a"), _digest(s, "b").alias("b"), n.alias("has_null"))
            for i, (s, n) in enumerate(zip(tried, has_null, strict=True))
        ]
        rows_of = digests.select(*(_digest(range(len(names)), x).alias(f"row_{x}") for x in "ab"), F.explode(F.array(*entries)).alias("e")).select("row_a", "row_b", "e.*")
        different = (F.min("row_a") != F.max("row_a")) | (F.min("row_b") != F.max("row_b"))
        groups = rows_of.groupBy("i", "a", "b").agg(different.alias("shared"), F.max("has_null").alias("has_null"))
        counted = {r.i: r for r in groups.groupBy("i").agg(F.max("shared").alias("shared"), F.count_if("has_null").alias("nulls")).collect()}
        keys += [(s, counted[i].nulls if i in counted else 0) for i, s in enumerate(tried) if i not in counted or not counted[i].shared]
    return [(tuple(names[i] for i in s), nulls) for s, nulls in keys]
