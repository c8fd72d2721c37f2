"""Table reads with declared schemas, and the replica ingest job."""

from joinlens.sources.schemas import PAYMENT_TABLES, SCHEMAS, schema_of
from joinlens.sources.tables import (
    SchemaMismatch,
    conform,
    read_payment_tables,
    read_table,
    stored_table,
)

__all__ = [
    "PAYMENT_TABLES",
    "SCHEMAS",
    "SchemaMismatch",
    "conform",
    "read_payment_tables",
    "read_table",
    "schema_of",
    "stored_table",
]
