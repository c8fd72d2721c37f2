"""One-to-one matching of ranked candidate pairs by deferred acceptance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed


def best_pairs(candidates: DataFrame, left: str, right: str, order_by: Sequence[str]) -> DataFrame:
    """The only choice of ``candidates`` that uses no ``left`` and no ``right`` twice and passes over a pair only for a better one.

    Pairs rank by ``order_by``, then by both ids, smaller first.  In each round every side names its best pair left; pairs that both
    sides name are chosen, and all others with their ids go.  Each round is an aggregation per id and two joins, and the best pair left
    is always chosen, so the rounds end.
    """
    order = [*order_by, left, right]
    left_over, chosen = checkpointed(candidates.select(*order).distinct()), None
    while not left_over.isEmpty():
        named = [left_over.groupBy(side).agg(F.min(F.struct(*order)).alias("pair")).select("pair") for side in (left, right)]
        agreed = checkpointed(named[0].join(named[1], "pair", "left_semi").select("pair.*"))
        left_over = checkpointed(left_over.join(agreed.select(left), left, "left_anti").join(agreed.select(right), right, "left_anti"))
        chosen = agreed if chosen is None else chosen.unionByName(agreed)
    return left_over if chosen is None else chosen
