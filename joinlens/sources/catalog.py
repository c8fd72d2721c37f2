"""Publishing the replica's current state as tables that reports read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinlens.functions.lists import strict_string_list
from joinlens.operators.latest import current_state
from joinlens.plans.common import output_path
from joinlens.sources.schemas import PAYMENT_TABLES
from joinlens.sources.tables import read_table

DATABASE = "payments"


def publish_catalog_tables(spark: SparkSession, source: str, database: str = DATABASE) -> DataFrame:
    """Write the current state of all five tables to ``database`` and return its payment intents.

    Payment methods become a list of strings.  Reports read the tables with the source
    ``catalog:<database>``.  A rerun replaces their contents; files lie in the session's output
    folder, so a session with a new catalog can publish over those of an earlier one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in PAYMENT_TABLES:
        rows = current_state(read_table(spark, source, name))
        if name == "payment_intent":
            rows = rows.withColumn("payment_method_types", strict_string_list(rows, "payment_method_types"))
        path = output_path(spark, "catalog", database, name)
        rows.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.payment_intent")
