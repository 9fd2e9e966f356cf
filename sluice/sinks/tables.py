"""Table writes under write and create dispositions, time partitions and routing.

Dispositions (names must match exactly):

====================  ==============  ==============  ==============
target                WRITE_APPEND    WRITE_TRUNCATE  WRITE_EMPTY
====================  ==============  ==============  ==============
missing, IF_NEEDED    create          create          create
missing, NEVER        error           error           error
exists, empty         write           write           write
exists, has rows      append          replace rows    error
====================  ==============  ==============  ==============

Columns are matched by name.  A write that names its ``load`` replaces the rows
that an earlier write of this load appended, so it can be repeated safely;
REQUIRED columns are checked row by row before the write, since Parquet tables
do not enforce NOT NULL.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import TableRef, Warehouse, aligned_columns, parse_table_spec

WRITE_APPEND, WRITE_TRUNCATE, WRITE_EMPTY = "WRITE_APPEND", "WRITE_TRUNCATE", "WRITE_EMPTY"
CREATE_IF_NEEDED, CREATE_NEVER = "CREATE_IF_NEEDED", "CREATE_NEVER"
WRITE_DISPOSITIONS = (WRITE_APPEND, WRITE_TRUNCATE, WRITE_EMPTY)
CREATE_DISPOSITIONS = (CREATE_IF_NEEDED, CREATE_NEVER)
PARTITION_TYPES = ("None", "Time")

DEADLETTER_SUFFIX = "_error_records"
# Column a 'Time'-partitioned table is split on when no partition column is named.
DEFAULT_PARTITION_COLUMN = "_PARTITIONTIME"
PARTITION_DATE = "partition_date"

CREATED, WRITTEN, APPENDED, REPLACED = "created", "written", "appended", "replaced"


class DispositionError(ValueError):
    """A write the dispositions forbid, or an unknown disposition name."""


class TableMissing(DispositionError):
    """The target does not exist and may not be created."""


class TableNotEmpty(DispositionError):
    """WRITE_EMPTY found rows in the target."""


def check_dispositions(write_disposition: str, create_disposition: str) -> None:
    if write_disposition not in WRITE_DISPOSITIONS:
        raise DispositionError(f"unknown write disposition {write_disposition!r}")
    if create_disposition not in CREATE_DISPOSITIONS:
        raise DispositionError(f"unknown create disposition {create_disposition!r}")


def resolve_deadletter_table(deadletter_table: str | None, output_table: str | None) -> str | None:
    """The dead-letter table: as given, or ``<output>_error_records`` only when not given.

    An empty string is kept as it is (and refused by job validation).
    """
    if deadletter_table is not None:
        return deadletter_table
    if output_table is None:
        return None
    return output_table + DEADLETTER_SUFFIX


def require_not_null(rows: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail the write on a null in a REQUIRED column."""
    if not columns:
        return rows
    checks = {
        c: F.when(F.col(f"`{c}`").isNull(), F.raise_error(F.lit(f"null in required column {c}"))).otherwise(
            F.col(f"`{c}`")
        )
        for c in columns
    }
    return rows.withColumns(checks)


def write_table(
    warehouse: Warehouse,
    table_spec: str,
    rows: DataFrame,
    write_disposition: str = WRITE_APPEND,
    create_disposition: str = CREATE_IF_NEEDED,
    schema: T.StructType | None = None,
    partition_by: tuple[str, ...] = (),
    required: tuple[str, ...] = (),
    describe: bool = True,
    load: str | None = None,
) -> str:
    """Write ``rows`` to a table under the dispositions; returns what happened.

    ``created`` (new table), ``written`` (existing empty table), ``appended`` or
    ``replaced``.  Raises ``TableMissing`` / ``TableNotEmpty`` for forbidden
    writes, before anything is written.  With ``describe=False`` an existing
    table is not probed for rows unless WRITE_EMPTY needs it (streams append
    every micro-batch and need no label), and ``appended`` / ``replaced`` is
    returned.
    """
    check_dispositions(write_disposition, create_disposition)
    rows = require_not_null(rows, required)
    if not warehouse.exists(table_spec):
        if create_disposition == CREATE_NEVER:
            raise TableMissing(f"table {table_spec} does not exist and may not be created")
        warehouse.create(table_spec, schema or rows.schema, partition_by)
        warehouse.insert(table_spec, rows, load=load)
        return CREATED
    empty = warehouse.is_empty(table_spec) if describe or write_disposition == WRITE_EMPTY else False
    if write_disposition == WRITE_EMPTY and not empty:
        raise TableNotEmpty(f"table {table_spec} is not empty")
    overwrite = write_disposition == WRITE_TRUNCATE
    warehouse.insert(table_spec, rows, overwrite=overwrite, load=load)
    if empty:
        return WRITTEN
    return REPLACED if overwrite else APPENDED


def with_partition_date(rows: DataFrame, partition_col: str | None, event_time: str = "event_time") -> DataFrame:
    """Add ``partition_date``: the UTC date of ``partition_col`` (default: the element time)."""
    source = partition_col if partition_col and partition_col != DEFAULT_PARTITION_COLUMN else event_time
    return rows.withColumn(PARTITION_DATE, F.to_date(F.col(f"`{source}`")))


def write_time_partitioned(
    warehouse: Warehouse,
    table_spec: str,
    rows: DataFrame,
    partition_type: str = "None",
    partition_col: str | None = None,
    event_time: str = "event_time",
    write_disposition: str = WRITE_APPEND,
    create_disposition: str = CREATE_IF_NEEDED,
    schema: T.StructType | None = None,
    required: tuple[str, ...] = (),
    describe: bool = True,
    load: str | None = None,
) -> str:
    """Write rows partitioned by UTC day when ``partition_type`` is ``'Time'``.

    The day comes from ``partition_col``, or from the element time (the
    message's publish time) when it is null or ``_PARTITIONTIME``.  With
    ``'None'`` the table has no partitions.  WRITE_TRUNCATE replaces the whole
    table once per call.
    """
    if partition_type not in PARTITION_TYPES:
        raise DispositionError(f"unknown partition type {partition_type!r}")
    if partition_type == "None":
        out = rows.drop(event_time) if event_time in rows.columns and schema is not None else rows
        return write_table(
            warehouse, table_spec, out, write_disposition, create_disposition, schema, (), required, describe, load
        )
    dated = with_partition_date(rows, partition_col, event_time)
    if event_time in dated.columns and (schema is None or event_time not in schema.fieldNames()):
        dated = dated.drop(event_time)
    base = schema or dated.drop(PARTITION_DATE).schema
    table_schema = T.StructType([*base.fields, T.StructField(PARTITION_DATE, T.DateType())])
    return write_table(
        warehouse, table_spec, dated, write_disposition, create_disposition, table_schema, (PARTITION_DATE,), required,
        describe, load,
    )


_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def template_column(template: str, rows: DataFrame) -> tuple[Column, Column]:
    """``(text, complete)`` of a ``{field}`` template filled from each row.

    Fields match columns ignoring case; booleans read ``true``/``false``.
    ``complete`` is false when a named field is null or not a column.
    """
    by_lower = {c.lower(): c for c in rows.columns}
    types = {f.name: f.dataType for f in rows.schema.fields}
    parts: list[Column] = []
    complete: Column = F.lit(True)
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        column = by_lower.get(m.group(1).strip().lower())
        if column is None:
            complete = F.lit(False)
            parts.append(F.lit(""))
        else:
            value = F.col(f"`{column}`")
            text = (
                F.when(value, F.lit("true")).otherwise(F.lit("false"))
                if isinstance(types[column], T.BooleanType)
                else value.cast("string")
            )
            complete = complete & value.isNotNull()
            parts.append(F.coalesce(text, F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return (F.concat(*parts) if parts else F.lit("")), complete


def route_rows(
    rows: DataFrame, default_table: str, dataset_template: str | None, table_template: str | None
) -> DataFrame:
    """Add ``dataset`` and ``table_name`` for each row.

    Templates apply only when both are given; a row missing a named field goes
    to ``default_table``.
    """
    ref = parse_table_spec(default_table)
    if not dataset_template or not table_template:
        return rows.withColumns({"dataset": F.lit(ref.dataset), "table_name": F.lit(ref.table)})
    dataset, ds_ok = template_column(dataset_template, rows)
    table, tb_ok = template_column(table_template, rows)
    ok = ds_ok & tb_ok
    return rows.withColumns(
        {
            "dataset": F.when(ok, dataset).otherwise(F.lit(ref.dataset)),
            "table_name": F.when(ok, table).otherwise(F.lit(ref.table)),
        }
    )


def _route_folder(dataset: str, table: str) -> str:
    """The name of a route's folder; ``write_routed`` derives the same from columns."""
    return hashlib.sha256(f"{dataset}\0{table}".encode()).hexdigest()


def write_routed(
    warehouse: Warehouse,
    rows: DataFrame,
    default_table: str,
    dataset_template: str | None,
    table_template: str | None,
    schema: T.StructType,
    routed_root: str,
    load: str | None = None,
) -> DataFrame:
    """Write each row to the table its templates name; returns ``(dataset, table_name, rows)`` of these rows.

    Rows of the default table go through the normal table write, so a table that
    exists already receives them.  All others are written at once: rows are gathered
    by route first, and adaptive execution cuts a large route into several tasks and
    puts small ones together, so the number of files follows the size of the tables.
    Each route's folder becomes a load of its table, which is created if missing.
    Only the distinct routes, never the rows, reach the driver.
    """
    ref = parse_table_spec(default_table)
    load = load or uuid.uuid4().hex
    routed = route_rows(rows, default_table, dataset_template, table_template)
    data = routed.select(*aligned_columns(routed, schema), "dataset", "table_name").persist()
    try:
        routes = data.groupBy("dataset", "table_name").agg(F.count(F.lit(1)).alias("rows")).collect()
        default = (F.col("dataset") == ref.dataset) & (F.col("table_name") == ref.table)
        others = [r for r in routes if (r["dataset"], r["table_name"]) != (ref.dataset, ref.table)]
        if len(others) < len(routes):
            write_table(
                warehouse, default_table, data.where(default).drop("dataset", "table_name"), schema=schema,
                describe=False, load=load,
            )
        if others:
            folder = f"{routed_root}/{uuid.uuid4().hex}"
            route = F.sha2(F.concat_ws("\0", "dataset", "table_name"), 256)
            named = data.where(~default).withColumn("_route", route).drop("dataset", "table_name")
            named.hint("rebalance", "_route").write.partitionBy("_route").parquet(folder)
        for r in others:
            table = TableRef(ref.project, r["dataset"], r["table_name"])
            if not warehouse.exists(table):
                warehouse.create(table, schema)
            warehouse.place(table, load, {(): f"{folder}/_route={_route_folder(r['dataset'], r['table_name'])}"})
    finally:
        data.unpersist()
    return warehouse.spark.createDataFrame(routes, "dataset string, table_name string, rows long")
