"""Warehouse tables addressed by ``project:dataset.table`` specs.

A spec maps to a Spark catalog table ``<prefix><dataset>.<table>`` stored as
Parquet under ``<root>/<prefix><dataset>/<table>``.  The project part names the
warehouse; every project maps to the one catalog this ``Warehouse`` wraps.  A
``prefix`` keeps the tables of one environment (or one test run) apart from
those of another.

Rows arrive in loads.  Each load is written to a new folder and then becomes a
partition of its table in one catalog step, so readers see all of it or nothing.
Writing a load again puts the new folder in the old one's place: a batch that is
replayed after a crash replaces its own earlier rows, and no file is removed.

Reading: ``read_table`` scans a whole table, ``read_query`` runs Spark SQL; a
query wins when both are given, and a job with neither is an error.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The partition column that tells a table's loads apart; ``Warehouse.read`` leaves it out.
LOAD = "_load"
# The folder that Spark names for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableRef:
    project: str | None
    dataset: str
    table: str

    @property
    def spec(self) -> str:
        head = f"{self.project}:" if self.project else ""
        return f"{head}{self.dataset}.{self.table}"


_SPEC = re.compile(r"^(?:(?P<project>[^:.]+):)?(?:(?P<dataset>[^:.]+)\.)?(?P<table>[^:.]+)$")


def parse_table_spec(spec: str, default_dataset: str = "default") -> TableRef:
    """Split ``project:dataset.table`` (project and dataset optional)."""
    if spec is None:
        raise ValueError("table spec is null")
    m = _SPEC.match(spec.strip())
    if not m or not m.group("table"):
        raise ValueError(f"not a table spec: {spec!r} (expected project:dataset.table)")
    return TableRef(m.group("project"), m.group("dataset") or default_dataset, m.group("table"))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_name(name: str) -> str:
    """``name`` as the catalog accepts it: characters other than a-z, 0-9 and _ become _x<hex>_.

    Different names stay different, also those that differ only in case.
    """
    return re.sub(r"[^a-z0-9_]|_(?=x)", lambda m: f"_x{m[0].encode().hex()}_", name)


class Warehouse:
    """Catalog tables for table specs, rooted at one storage folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._databases: set[str] = set()

    def ref(self, spec: str | TableRef) -> TableRef:
        return spec if isinstance(spec, TableRef) else parse_table_spec(spec)

    def database(self, spec: str | TableRef) -> str:
        return f"{self.prefix}{catalog_name(self.ref(spec).dataset)}"

    def table_name(self, spec: str | TableRef) -> str:
        ref = self.ref(spec)
        return f"{_ident(self.database(ref))}.{_ident(catalog_name(ref.table))}"

    def location(self, spec: str | TableRef) -> str:
        ref = self.ref(spec)
        return f"{self.root}/{self.database(ref)}/{catalog_name(ref.table)}"

    def exists(self, spec: str | TableRef) -> bool:
        return self.spark.catalog.tableExists(self.table_name(spec))

    def create(
        self,
        spec: str | TableRef,
        schema: T.StructType,
        partition_by: tuple[str, ...] | list[str] = (),
    ) -> None:
        """Create an empty table with these columns, of which ``partition_by`` split each load further."""
        ref = self.ref(spec)
        self.ensure_database(ref)
        columns = ", ".join(
            f"{_ident(f.name)} {f.dataType.simpleString()}" for f in [*schema.fields, T.StructField(LOAD, T.StringType())]
        )
        parts = ", ".join(_ident(p) for p in (LOAD, *partition_by))
        self.spark.sql(
            f"CREATE TABLE {self.table_name(ref)} ({columns}) USING parquet PARTITIONED BY ({parts}) "
            f"LOCATION {_sql_string(self.location(ref))}"
        )

    def ensure_database(self, spec: str | TableRef) -> None:
        database = self.database(spec)
        if database not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
            self._databases.add(database)

    def attach(self, spec: str | TableRef, path: str) -> None:
        """Register existing Parquet files as the table ``spec``, to be read only; nothing is copied."""
        ref = self.ref(spec)
        self.ensure_database(ref)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(ref)} USING parquet LOCATION {_sql_string(path)}")

    def read(self, spec: str | TableRef, besides: str | None = None) -> DataFrame:
        """The table's current rows, without those of the load ``besides``.

        The file listing is refreshed first, since streaming micro-batches write
        through sessions of their own.
        """
        name = self.table_name(spec)
        self.spark.catalog.refreshTable(name)
        rows = self.spark.read.table(name)
        if besides is not None:
            rows = rows.where(F.col(LOAD) != besides)
        return rows.drop(LOAD)

    def columns(self, spec: str | TableRef) -> list[str]:
        return self.read(spec).columns

    def is_empty(self, spec: str | TableRef) -> bool:
        return self.read(spec).isEmpty()

    def insert(self, spec: str | TableRef, rows: DataFrame, overwrite: bool = False, load: str | None = None) -> None:
        """Insert rows matched to the table's columns by name (missing ones as null).

        Rows of the same ``load`` are replaced; without a name the load is a new one.
        ``overwrite`` replaces all rows of the table.
        """
        name = self.table_name(spec)
        load = load or uuid.uuid4().hex
        columns = self.spark.read.table(name).schema
        ordered = align_to(rows.withColumn(LOAD, F.lit(load)), columns)
        if overwrite:
            ordered.write.insertInto(name, overwrite=True)
            return
        split_by = [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition and c.name != LOAD]
        folder = f"{self.location(spec)}/_loads/{uuid.uuid4().hex}"
        data = ordered.drop(LOAD)
        if not split_by:
            data.write.parquet(folder)
            self.place(spec, load, {(): folder})
            return
        # Gathered by partition, so that each gets files by its size and not one from every task.
        data.hint("rebalance", *split_by).write.partitionBy(*split_by).parquet(folder)
        self.place(spec, load, _partition_folders(self.spark, folder, split_by))

    def place(self, spec: str | TableRef, load: str, folders: dict[tuple[tuple[str, str | None], ...], str]) -> None:
        """Make written folders, by their other partition values, the table's rows of ``load``."""
        if not folders:
            return
        name = self.table_name(spec)
        parts = {
            "PARTITION (" + ", ".join(f"{_ident(c)} = {_sql_value(v)}" for c, v in ((LOAD, load), *values)) + ")": folder
            for values, folder in folders.items()
        }
        # The tables are external: dropping a partition only forgets it.
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(parts)}")
        self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"{p} LOCATION {_sql_string(f)}" for p, f in parts.items()))

    def replace_parts(self, spec: str | TableRef, rows: DataFrame, load: str) -> None:
        """Put ``rows`` in the place of all partitions of ``load`` that they fall into; others stay untouched.

        Each partition is switched to its new files in one step, so it is never missing or empty in between.
        """
        name = self.table_name(spec)
        split_by = [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition and c.name != LOAD]
        folder = f"{self.location(spec)}/_loads/{uuid.uuid4().hex}"
        rows.write.partitionBy(*split_by).parquet(folder)
        for values, written in _partition_folders(self.spark, folder, split_by).items():
            part = "PARTITION (" + ", ".join(f"{_ident(c)} = {_sql_value(v)}" for c, v in ((LOAD, load), *values)) + ")"
            location = f"LOCATION {_sql_string(written)}"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} {location}")
            self.spark.sql(f"ALTER TABLE {name} {part} SET {location}")


def _partition_folders(spark: SparkSession, folder: str, columns: list[str]) -> dict[tuple[tuple[str, str | None], ...], str]:
    """The partition folders just written under ``folder``, by their values.

    Only partition values such as days reach the driver, never rows.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/*=*" * len(columns))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    out = {}
    for status in found:
        written = status.getPath().toString()
        pairs = [unquote(part).split("=", 1) for part in written.split("/")[-len(columns):]]
        out[tuple((c, None if v == NULL_PARTITION else v) for c, v in pairs)] = written
    return out


def aligned_columns(rows: DataFrame, schema: T.StructType) -> list:
    """Columns of ``schema`` in order, taken from ``rows`` by name (case-insensitive)."""
    by_lower = {c.lower(): c for c in rows.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return cols


def align_to(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``, in order, matched by name."""
    return rows.select(*aligned_columns(rows, schema))


def _sql_value(value: str | None) -> str:
    return "NULL" if value is None else _sql_string(value)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_table(warehouse: Warehouse, table_spec: str) -> DataFrame:
    """Scan a whole table."""
    return warehouse.read(table_spec)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1000) -> DataFrame:
    """The rows of a table that only grows, as a stream: each of its Parquet files once, also those added later.

    ``path`` names the table's folder, or its only file.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    # A plain path must be a folder; one that is written as a pattern may be a file as well.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/{{{name}}}")


def read_query(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query as the source."""
    return spark.sql(query)


def read_source(
    spark: SparkSession, warehouse: Warehouse | None, input_table_spec: str | None, query: str | None
) -> DataFrame:
    """The job's source: the query if given, else the whole table; neither is an error."""
    if query:
        return read_query(spark, query)
    if input_table_spec:
        if warehouse is None:
            raise ValueError("a table source needs a warehouse")
        return read_table(warehouse, input_table_spec)
    raise ValueError("a source needs input_table_spec or query")

