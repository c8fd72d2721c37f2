"""Generic DataFrame operators: any table, any key column."""

from joinlens.operators.audit import (
    join_audit,
    join_audit_by,
    join_cardinality,
    join_row_classes,
    paired_key_counts,
    replicate_rows,
)
from joinlens.operators.fanout import fanout_details, fanout_histogram
from joinlens.operators.holdout import holdout_cutoff, with_holdout
from joinlens.operators.latest import current_state, join_latest, latest_per_key, snapshot_as_of
from joinlens.operators.reshape import (
    collapse_max,
    conditional_aggregates,
    conditional_pivot,
    nest_details,
    nested_rows,
    unnest_details,
)

__all__ = [
    "collapse_max",
    "conditional_aggregates",
    "conditional_pivot",
    "current_state",
    "fanout_details",
    "fanout_histogram",
    "holdout_cutoff",
    "join_audit",
    "join_audit_by",
    "join_cardinality",
    "join_latest",
    "join_row_classes",
    "latest_per_key",
    "nest_details",
    "nested_rows",
    "paired_key_counts",
    "replicate_rows",
    "snapshot_as_of",
    "unnest_details",
    "with_holdout",
]
