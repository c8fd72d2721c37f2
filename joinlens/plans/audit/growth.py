"""How large a chain of joins gets, and from when on keys matched better or worse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.functions.time import since, utc_date
from joinlens.plans.common import OVERVIEW_START
from joinlens.sources.tables import read_table

# What each further table of the overview joins a charge on.
CHARGE_TABLES = {"balance_transaction": "source", "refund": "charge_id", "dispute": "charge_id"}
# What a new period costs, against the squared differences of the days' matched shares that it saves.
PERIOD_COST = 25.0


def join_chain_growth(spark: SparkSession, source: str, start=OVERVIEW_START) -> DataFrame:
    """Rows of the overview's chain of joins after each step, were nothing reduced to its latest row, and the intent with most of them.

    The joins are never run: rows are counted per key, and a chain's length is a product of such counts.
    """
    rows = {t: read_table(spark, source, t).where(since("created", start)) for t in ("payment_intent", "charge", *CHARGE_TABLES)}
    rows["balance_transaction"] = rows["balance_transaction"].where("type <> 'reserved_funds'")
    charges = rows["charge"].where("payment_intent_id IS NOT NULL").groupBy("id", "payment_intent_id").agg(F.count("*").alias("n1"))
    for step, (table, key) in enumerate(CHARGE_TABLES.items(), 2):
        counts = rows[table].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("more"))
        charges = charges.join(counts, "id", "left").withColumn(f"n{step}", F.col(f"n{step - 1}") * F.coalesce("more", F.lit(1))).drop("more")
    per_intent = charges.groupBy(F.col("payment_intent_id").alias("id")).agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(1, 5)))
    intents = rows["payment_intent"].groupBy("id").agg(F.count("*").alias("n0"))
    chain = intents.join(per_intent, "id", "left").select("id", *(F.col("n0") * (F.coalesce(f"n{k}", F.lit(1)) if k else 1) for k in range(5))).toDF("id", *(f"n{k}" for k in range(5)))
    # The smallest id of the largest count: counts are compared first, then ids, so the count is negated.
    heaviest = [F.min(F.when(F.col("id").isNotNull(), F.struct((-F.col(f"n{k}")).alias("n"), "id"))).alias(f"most{k}") for k in range(5)]
    sums = chain.agg(*(F.coalesce(F.sum(f"n{k}"), F.lit(0)).alias(f"n{k}") for k in range(5)), *heaviest)
    steps = [
        F.struct(
            F.lit(k + 1).alias("step"), F.lit(table).alias("table_name"), F.col(f"n{k}").alias("joined_rows"),
            F.col(f"most{k}.id").alias("heaviest_intent_id"), F.coalesce(-F.col(f"most{k}.n"), F.lit(0)).alias("heaviest_rows"),
        )
        for k, table in enumerate(rows)
    ]
    return sums.select(F.inline(F.array(*steps)))


def periods(count: Sequence[int], matched: Sequence[int], cost: float) -> list[int]:
    """Where the periods begin that days with ``count`` rows, of which ``matched`` match, are best cut into.

    The days' squared distances from their period's share, weighted by their rows, and ``cost`` per period are least; of equal cuts
    one with fewest periods is taken.
    """
    n, m = np.asarray(count, float), np.asarray(matched, float)
    rows, hits, squares = (np.append(0.0, np.cumsum(x)) for x in (n, m, m * m / n))
    best = np.zeros(len(n) + 1)
    number, begin = np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    for end in range(1, len(n) + 1):
        spread = squares[end] - squares[:end] - (hits[end] - hits[:end]) ** 2 / (rows[end] - rows[:end])
        total = best[:end] + np.maximum(spread, 0) + cost
        near = np.flatnonzero(total <= total.min() + 1e-9)
        begin[end] = near[number[near].argmin()]
        best[end], number[end] = total[begin[end]], number[begin[end]] + 1
    starts, at = [], len(n)
    while at:
        at = begin[at]
        starts.append(int(at))
    return starts[::-1]


def match_rate_changes(spark: SparkSession, source: str) -> DataFrame:
    """Periods in which charges and till payments matched payment intents about equally well, and their matched shares.

    Rows are first counted per table and day; only these few numbers, one for each day, come together to be cut into periods.
    """
    intents = read_table(spark, source, "payment_intent").select("id").distinct()
    tables = [
        read_table(spark, source, t).groupBy(F.lit(t).alias("table_name"), "payment_intent_id", utc_date("created").alias("day")).count()
        for t in ("charge", "till_charge")
    ]
    used = reduce(DataFrame.unionAll, tables)
    known = used.join(intents, used["payment_intent_id"] == intents["id"], "left")
    days = known.groupBy("table_name", "day").agg(F.sum("count").alias("n"), F.sum(F.when(F.col("id").isNotNull(), F.col("count")).otherwise(0)).alias("m"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        share = days.m.sum() / days.n.sum()
        starts = periods(days.n, days.m, PERIOD_COST * share * (1 - share))
        parts = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
        found = [(p.table_name.iloc[0], p.day.iloc[0], p.day.iloc[-1], p.n.sum(), p.m.sum(), p.m.sum() / p.n.sum()) for p in parts]
        return pd.DataFrame(found, columns=["table_name", "first_day", "last_day", "row_count", "matched_rows", "matched_share"])

    return days.where("day IS NOT NULL").groupBy("table_name").applyInPandas(
        cut, "table_name string, first_day date, last_day date, row_count bigint, matched_rows bigint, matched_share double"
    )
