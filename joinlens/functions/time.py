"""Time bounds that do not depend on the session time zone.

All bounds are UTC instants.  A Python ``datetime`` with ``tzinfo=UTC`` becomes
an exact ``TimestampType`` literal, so filters such as ``created >= start``
constant-fold and reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_instant(value: str | date | datetime) -> datetime:
    """Turn ``'2024-09-01'``, ``'2024-09-01 00:00:00 UTC'`` or a datetime into an aware UTC datetime.

    A value without a zone is taken to be UTC; a value with one is converted.
    """
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day)
    else:
        text = value.strip()
        if text.upper().endswith(" UTC"):
            text = text[:-4]
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def as_utc_instant(col: Column | str) -> Column:
    """Read a ``timestamp_ntz`` column as a UTC instant (its wall clock is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")


def in_window(col: Column | str, start, end=None) -> Column:
    """``start <= col < end``; the end is exclusive and optional.

    ``between`` is not used because it includes the end.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = c >= F.lit(utc_instant(start))
    if end is not None:
        cond = cond & (c < F.lit(utc_instant(end)))
    return cond


def since(col: Column | str, start) -> Column:
    """``col >= start`` with no upper bound."""
    return in_window(col, start, None)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant, computed from epoch microseconds.

    ``to_date`` would use the session time zone; this does not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_starts(start, end) -> list[datetime]:
    """First instants of the UTC calendar months that intersect ``[start, end)``."""
    s, e = utc_instant(start), utc_instant(end)
    out = []
    cur = datetime(s.year, s.month, 1, tzinfo=timezone.utc)
    while cur < e:
        out.append(cur)
        cur = datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1, tzinfo=timezone.utc)
    return out
