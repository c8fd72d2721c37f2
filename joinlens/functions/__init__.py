"""Column-level helpers built only from ``pyspark.sql.functions``."""

from joinlens.functions.numeric import percentage, safe_ratio
from joinlens.functions.time import (
    as_utc_instant,
    in_window,
    month_starts,
    since,
    utc_date,
    utc_instant,
)

__all__ = [
    "as_utc_instant",
    "in_window",
    "month_starts",
    "percentage",
    "safe_ratio",
    "since",
    "utc_date",
    "utc_instant",
]
