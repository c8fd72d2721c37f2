"""Replica tables read as unbounded streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinlens.sources.schemas import SCHEMAS
from joinlens.sources.tables import table_path


def replica_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``table`` from ``source`` with its declared schema; files are taken oldest first.

    The table is the folder ``<source>/<table>``, or ``<source>/<table>.parquet`` as a folder or one
    file.  Spark's own file listing finds it, so any storage that Spark reads will do.
    A table in none of these places, or in two, raises an error.
    """
    path = table_path(spark, source, table)
    spark.read.schema(SCHEMAS[table]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
