"""Which payments are touched by new replica rows, and all rows that belong to them.

Both work on the logs that the upsert streams keep: every stored version of each table's rows,
with the micro-batch that brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from joinlens.checkpoints import checkpointed
from joinlens.operators.latest import current_state
from joinlens.streaming.keyed import BATCH_COL

# The column that names the charge of a row.
CHARGE_REFERENCES = {"balance_transaction": "source", "refund": "charge_id", "dispute": "charge_id"}


def touched_intents(logs: dict[str, DataFrame], seen: dict[str, int]) -> DataFrame:
    """``id`` of every payment that rows newer than the batches ``seen`` belong to, or once belonged to.

    Earlier versions count too: a charge that moves to another payment touches both.
    """
    new = {t: log.where(log[BATCH_COL] > seen.get(t, -1)).select("id").distinct() for t, log in logs.items()}
    charges = new["charge"]
    for table, column in CHARGE_REFERENCES.items():
        charges = charges.union(logs[table].join(new[table], "id", "left_semi").select(column))
    payments = logs["charge"].join(charges.distinct(), "id", "left_semi").select("payment_intent_id")
    return new["payment_intent"].union(payments).where("id IS NOT NULL").distinct()


def _current_rows_of(log: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Current state of the rows that have, or had, one of ``keys`` in ``column``."""
    ids = log.join(keys.toDF(column), column, "left_semi").select("id").distinct()
    return current_state(log.join(ids, "id", "left_semi").drop(BATCH_COL))


def tables_of_intents(logs: dict[str, DataFrame], intents: DataFrame) -> dict[str, DataFrame]:
    """Current rows of all five tables that can show in the overview of ``intents``."""
    charges = checkpointed(_current_rows_of(logs["charge"], "payment_intent_id", intents))
    tables = {t: _current_rows_of(logs[t], column, charges.select("id")) for t, column in CHARGE_REFERENCES.items()}
    return tables | {"charge": charges, "payment_intent": _current_rows_of(logs["payment_intent"], "id", intents)}
