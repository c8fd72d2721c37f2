"""What unmatched join keys were probably meant to be, and which columns identify a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.operators.keys import smallest_keys
from joinlens.operators.similar import nearest_texts
from joinlens.sources.tables import read_payment_tables, read_table


def join_key_repairs(spark: SparkSession, source: str, max_distance: int = 2) -> DataFrame:
    """For each intent id on charges or till payments that no intent has, the most similar ids that exist.

    Ids that people type in have wrong, missing, doubled and swapped letters.  An id without a similar one
    is listed with nulls: its intent was probably never replicated.
    """
    intents = read_table(spark, source, "payment_intent").select("id").distinct()
    charges = read_table(spark, source, "charge").select("payment_intent_id", F.lit(1).alias("charge"), F.lit(0).alias("till"))
    tills = read_table(spark, source, "till_charge").select("payment_intent_id", F.lit(0).alias("charge"), F.lit(1).alias("till"))
    used = charges.unionAll(tills).where("payment_intent_id IS NOT NULL").groupBy(F.col("payment_intent_id").alias("missing_key"))
    counted = used.agg(F.sum("charge").alias("charge_rows"), F.sum("till").alias("till_rows"))
    missing = counted.join(intents, counted["missing_key"] == intents["id"], "left_anti")
    found = nearest_texts(missing.select("missing_key"), intents, max_distance).toDF("missing_key", "suggested_id", "distance")
    return missing.join(found, "missing_key", "left").select("missing_key", "suggested_id", "distance", "charge_rows", "till_rows")


def composite_key_discovery(spark: SparkSession, source: str, max_columns: int = 3) -> DataFrame:
    """The smallest sets of columns that identify a row of each replica table, to join and remove repeated rows on."""
    rows = [
        (name, ",".join(columns), len(columns), nulls)
        for name, table in read_payment_tables(spark, source).items()
        for columns, nulls in smallest_keys(table, max_columns)
    ]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int, null_rows bigint")
