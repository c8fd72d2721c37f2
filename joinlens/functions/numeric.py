"""Ratios and percentages that never raise on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(part, total) -> Column:
    """``part / total`` as a double, NULL when ``total`` is 0 or NULL."""
    return F.try_divide(_c(part).cast("double"), F.nullif(_c(total), F.lit(0)).cast("double"))


def percentage(part, total, scale: int = 2) -> Column:
    """Divide, multiply by 100, then round half up to ``scale`` places; NULL when ``total`` is 0."""
    return F.round(safe_ratio(part, total) * F.lit(100.0), scale)
