"""Choice of the vectors of a table that can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """The rows of ``table`` whose array ``vector`` is neither null nor empty and holds only finite numbers.

    Arithmetic needs vectors of one length, so if there are several, only the commonest
    length stays (the longest of equally common ones).
    """
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = table.where((F.size(v) > 0) & ~odd)
    length = whole.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size(v) == length.n) if length else whole
