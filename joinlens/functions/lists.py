"""Lists of strings, stored as such or as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
_ARRAY_OF_STRINGS = rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?+\]{_SPACE}\z"


def string_list(df: DataFrame, column: str) -> Column:
    """``column`` of ``df`` as a list: a stored list as it is, JSON text parsed."""
    if isinstance(df.schema[column].dataType, T.ArrayType):
        return F.col(column)
    return F.from_json(column, "array<string>")


def strict_string_list(df: DataFrame, column: str) -> Column:
    """Like :func:`string_list`, but text other than a JSON array of strings gives NULL.

    ``from_json`` alone would turn numbers and objects inside the array into text, and accept
    single quotes.
    """
    parsed = string_list(df, column)
    if isinstance(df.schema[column].dataType, T.ArrayType):
        return parsed
    return F.when(F.col(column).rlike(_ARRAY_OF_STRINGS), parsed)
