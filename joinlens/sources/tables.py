"""Reading tables with a declared schema, checked before any work starts.

A table lives either in ``<source>/<name>.parquet`` (one file or a folder) or in
``<source>/<name>/``, or in the catalog.  A list of strings may stand where JSON text is
declared, and stays a list.  The stored schema is compared with the declared one: a missing column or a type that cannot be widened safely raises
:class:`SchemaMismatch`, so a job fails before it writes anything.  Columns are
then selected in declared order; Catalyst prunes whatever a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinlens.functions.time import as_utc_instant
from joinlens.sources.schemas import PAYMENT_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


# Stored type -> declared types it may be widened to without loss.
_WIDENINGS = {
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType()),
    T.ShortType(): (T.IntegerType(), T.LongType()),
    T.IntegerType(): (T.LongType(),),
    T.FloatType(): (T.DoubleType(),),
    T.TimestampNTZType(): (T.TimestampType(),),
}


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """A pattern for ``<source>/<name>`` or ``<source>/<name>.parquet``; if both exist, rows could be read twice, so that is an error."""
    pattern = f"{source.rstrip('/')}/{{{name},{name}.parquet}}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if found is not None and len(found) > 1:
        raise ValueError(f"table {name} is stored twice: {', '.join(str(f.getPath()) for f in found)}")
    return pattern


def stored_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` as stored in ``source``.

    ``source`` is a folder on any storage that Spark reads, or ``catalog:<database>`` for tables
    and views that the session knows by name (``catalog:`` alone for the current database).
    """
    if source.startswith("catalog:"):
        database = source.removeprefix("catalog:")
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(table_path(spark, source, name))


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly its columns, in order and type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
            continue
        have = stored[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif field.dataType in _WIDENINGS.get(have, ()):
            if isinstance(have, T.TimestampNTZType):
                cols.append(as_utc_instant(field.name).alias(field.name))
            else:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif isinstance(have, T.ArrayType) and have.elementType == field.dataType == T.StringType():
            cols.append(F.col(field.name))
        else:
            problems.append(
                f"column {field.name} is {have.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def read_table(
    spark: SparkSession, source: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``name`` from ``source`` and conform it to its declared schema."""
    declared = schema if schema is not None else SCHEMAS[name]
    raw = stored_table(spark, source, name)
    return conform(raw, declared, name)


def read_payment_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """All five payment tables, each checked against its declared schema."""
    return {name: read_table(spark, source, name) for name in PAYMENT_TABLES}
