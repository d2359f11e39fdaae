"""The persistent audit log of metric calls, shared by single calls and batches."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from lapsewise.sources.schemas import SCHEMAS
from lapsewise.sources.warehouse import StagedChange, Warehouse, WriteConflictError

CALL_LOG = "metric_call_log"

ARGUMENT_TYPES = {
    name: dtype
    for name, dtype in SCHEMAS["metric_calls"].items()
    if name not in ("call_id", "tool")
}

# ``arguments`` stores the call's arguments as JSON, including any that do not fit the typed columns.
LOG_COLUMNS = {
    **SCHEMAS["metric_calls"],
    "status": "string",
    "row_count": "bigint",
    "error": "string",
    "duration_s": "double",
    "logged_at": "timestamp",
    "arguments": "string",
}


def append_entries(
    warehouse: Warehouse, entries: DataFrame, *staged_changes: StagedChange
) -> None:
    """Append log entries in one atomic commit with ``staged_changes``, retrying on write conflicts."""
    while True:
        with suppress(WriteConflictError):
            return warehouse.publish(
                *staged_changes,
                warehouse.stage_append(CALL_LOG, entries.select(*LOG_COLUMNS)),
            )
