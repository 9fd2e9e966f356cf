"""Dead-letter tables: created with the dead-letter schema when missing, append only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.operators.deadletter import DEADLETTER_SCHEMA
from sluice.sinks.tables import require_not_null
from sluice.sources.tables import Warehouse


def append_deadletters(warehouse: Warehouse, table_spec: str, rows: DataFrame, load: str | None = None) -> None:
    """Append dead-letter rows, creating the table with the dead-letter schema if needed.

    Rows that an earlier write of the same ``load`` appended are replaced.
    """
    if not table_spec:
        raise ValueError("dead-letter table is empty")
    if not warehouse.exists(table_spec):
        warehouse.create(table_spec, DEADLETTER_SCHEMA)
    warehouse.insert(table_spec, require_not_null(rows, ("timestamp",)), load=load)
