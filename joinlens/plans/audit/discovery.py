"""Which columns of the replica tables can join, found from their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.functions.numeric import percentage
from joinlens.sources.tables import read_payment_tables


def join_key_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Per ordered pair of text columns of two tables that share a value: overlap and size of the join.

    Rows are first counted per column and value, so a frequent value costs one row per task.
    A value then meets only the columns that hold it, of which there are a few dozen at most,
    and never other rows.  Each column is also paired with itself, which counts its distinct values.
    """
    counts = []
    for name, rows in read_payment_tables(spark, source).items():
        texts = [c for c, kind in rows.dtypes if kind == "string"]
        values = rows.select(*texts).unpivot([], texts, "column", "value").where("value IS NOT NULL")
        counts.append(values.select(F.lit(name).alias("table"), "column", "value").groupBy("table", "column", "value").agg(F.count("*").alias("n")))
    holders = reduce(DataFrame.union, counts).groupBy("value").agg(F.collect_list(F.struct("table", "column", "n")).alias("held"))
    pairs = holders.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b"))
    overlap = pairs.groupBy(
        F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"),
        F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"),
    ).agg(
        F.count("*").alias("shared_values"),
        F.max("a.n").alias("from_max_rows"),
        F.max("b.n").alias("to_max_rows"),
        F.sum(F.col("a.n") * F.col("b.n")).alias("joined_rows"),
    )
    itself = F.when((F.col("from_table") == F.col("to_table")) & (F.col("from_column") == F.col("to_column")), F.col("shared_values"))
    sized = overlap.withColumns({
        "from_values": F.max(itself).over(Window.partitionBy("from_table", "from_column")),
        "to_values": F.max(itself).over(Window.partitionBy("to_table", "to_column")),
    })
    return sized.where("from_table <> to_table").select(
        "from_table", "from_column", "to_table", "to_column", "from_values", "to_values", "shared_values",
        percentage("shared_values", "from_values").alias("contained_percentage"),
        "from_max_rows", "to_max_rows", "joined_rows",
    )
