"""Declared table schemas: ``[{name, type, mode, fields?}]`` lists stored as JSON.

A target table's schema is declared as a JSON list of fields.  Eleven type names
are known; any other name (``INT64``, ``integer``: the lookup is case-sensitive)
becomes STRING.  ``mode`` is NULLABLE, REQUIRED or REPEATED; RECORD fields nest
a ``fields`` list.  A field without ``name``, ``type`` or ``mode`` makes the
whole schema unreadable.

``declared_fields`` flattens the lists of a whole schema table on the executors
(one row per field, nested ones included).  ``load_declared_schema`` reads the
one schema a job needs to build its plan: a single configuration row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type name -> Spark SQL type name of the loaded column.
DECLARED_TYPES = {
    "BOOLEAN": "BOOLEAN",
    "BYTES": "BINARY",
    "DATE": "DATE",
    "DATETIME": "TIMESTAMP_NTZ",
    "FLOAT": "DOUBLE",
    "INTEGER": "BIGINT",
    "NUMERIC": "DECIMAL(38,9)",
    "STRING": "STRING",
    "TIME": "STRING",
    "TIMESTAMP": "TIMESTAMP",
}
RECORD = "RECORD"
MODES = ("NULLABLE", "REQUIRED", "REPEATED")

INVALID_FIELD = "invalid field"


def _fields_type(levels: int) -> str:
    """The type of a field list whose RECORDs nest ``levels`` deep, itself included."""
    inner = f",fields:{_fields_type(levels - 1)}" if levels > 1 else ",fields:array<string>"
    return f"array<struct<name:string,type:string,mode:string{inner}>>"


def _nesting(table_schemas: DataFrame) -> int:
    """How deep the lists of the declared schemas nest (1 for schemas without RECORDs)."""
    brackets = F.regexp_extract_all("schema_json", F.lit(r"[\[\]]"), F.lit(0))
    start = F.struct(F.lit(0).alias("open"), F.lit(1).alias("most"))

    def step(seen: Column, bracket: Column) -> Column:
        depth = seen["open"] + F.when(bracket == "[", 1).otherwise(-1)
        return F.struct(depth.alias("open"), F.greatest(seen["most"], depth).alias("most"))

    return table_schemas.agg(F.max(F.aggregate(brackets, start, step, lambda seen: seen["most"]))).first()[0] or 1


def _leaf_type(type_name: Column) -> Column:
    expr = None
    for declared, spark_name in DECLARED_TYPES.items():
        cond = type_name == F.lit(declared)
        expr = F.when(cond, F.lit(spark_name)) if expr is None else expr.when(cond, F.lit(spark_name))
    return expr.otherwise(F.lit("STRING"))


def _spark_type(field: Column, levels: int) -> Column:
    """DDL text of the column a declared field loads into."""
    if levels > 1:
        members = F.transform(
            F.coalesce(field["fields"], F.array().cast(_fields_type(levels - 1))),
            lambda g: F.concat(g["name"], F.lit(":"), _spark_type(g, levels - 1)),
        )
        record = F.concat(F.lit("STRUCT<"), F.array_join(members, ","), F.lit(">"))
    else:
        record = F.lit(None).cast("string")
    base = F.when(field["type"] == F.lit(RECORD), record).otherwise(_leaf_type(field["type"]))
    return F.when(field["mode"] == F.lit("REPEATED"), F.concat(F.lit("ARRAY<"), base, F.lit(">"))).otherwise(base)


def _flatten(fields: Column, prefix: Column, levels: int) -> Column:
    """All fields of a list and of its nested RECORDs, as one array of structs."""
    own = F.transform(
        fields,
        lambda f, i: F.struct(
            F.concat(prefix, f["name"]).alias("path"),
            (i + 1).cast("int").alias("position"),
            f["type"].alias("type"),
            f["mode"].alias("mode"),
            _spark_type(f, levels).alias("spark_type"),
            (F.coalesce(f["mode"], F.lit("")) != F.lit("REQUIRED")).alias("nullable"),
            (
                f["name"].isNotNull()
                & f["type"].isNotNull()
                & f["mode"].isNotNull()
            ).alias("complete"),
        ),
    )
    if levels == 1:
        return own
    nested = F.flatten(
        F.transform(
            fields,
            lambda f: _flatten(
                F.coalesce(f["fields"], F.array().cast(_fields_type(levels - 1))),
                F.concat(prefix, f["name"], F.lit(".")),
                levels - 1,
            ),
        )
    )
    return F.concat(own, nested)


def declared_fields(table_schemas: DataFrame) -> DataFrame:
    """One row per declared field (nested ones included) with its Spark type.

    Input columns: ``table_spec``, ``schema_json``.  Output: ``table_spec, path,
    position, type, mode, spark_type, nullable, error``.  A schema that cannot be
    read gives a single row whose field columns are null and ``error`` is
    ``'invalid field'``.
    """
    levels = _nesting(table_schemas)
    parsed = table_schemas.select(
        "table_spec", F.from_json("schema_json", _fields_type(levels)).alias("fields")
    ).select(
        "table_spec",
        F.coalesce(_flatten(F.col("fields"), F.lit(""), levels), F.array()).alias("flat"),
        F.col("fields").isNotNull().alias("readable"),
    )
    valid = F.col("readable") & F.forall("flat", lambda f: f["complete"])
    invalid_row = F.array(
        F.struct(
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("type"),
            F.lit(None).cast("string").alias("mode"),
            F.lit(None).cast("string").alias("spark_type"),
            F.lit(None).cast("boolean").alias("nullable"),
            F.lit(INVALID_FIELD).alias("error"),
        )
    )
    valid_rows = F.transform(
        "flat",
        lambda f: F.struct(
            f["path"].alias("path"),
            f["position"].alias("position"),
            f["type"].alias("type"),
            f["mode"].alias("mode"),
            f["spark_type"].alias("spark_type"),
            f["nullable"].alias("nullable"),
            F.lit(None).cast("string").alias("error"),
        ),
    )
    return parsed.select(
        "table_spec", F.explode(F.when(valid, valid_rows).otherwise(invalid_row)).alias("f")
    ).select("table_spec", "f.*")


@dataclass(frozen=True)
class DeclaredField:
    """One declared field; ``fields`` holds the members of a RECORD."""

    name: str
    type: str
    mode: str
    fields: tuple["DeclaredField", ...] = ()

    @property
    def is_record(self) -> bool:
        return self.type == RECORD

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def check_type(self) -> str:
        """The type name checks and conversions use: unknown names mean STRING."""
        if self.type == RECORD or self.type in DECLARED_TYPES:
            return self.type
        return "STRING"

    def element_type(self) -> T.DataType:
        if self.is_record:
            return T.StructType(
                [T.StructField(f.name, f.data_type(), not f.required) for f in self.fields]
            )
        return _SPARK_TYPES[DECLARED_TYPES.get(self.type, "STRING")]

    def data_type(self) -> T.DataType:
        element = self.element_type()
        return T.ArrayType(element) if self.repeated else element


_SPARK_TYPES = {
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "DECIMAL(38,9)": T.DecimalType(38, 9),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}


@dataclass(frozen=True)
class DeclaredSchema:
    """A table's declared fields, in declaration order."""

    table_spec: str
    fields: tuple[DeclaredField, ...]

    def struct_type(self) -> T.StructType:
        """Column types and nullability of the table (REQUIRED means NOT NULL)."""
        return T.StructType([T.StructField(f.name, f.data_type(), not f.required) for f in self.fields])

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


class SchemaNotReadable(ValueError):
    """A declared schema is missing, unreadable or too large to load."""


def load_declared_schema(table_schemas: DataFrame, table_spec: str) -> DeclaredSchema:
    """Read one table's declared schema into a ``DeclaredSchema``.

    Only that table's one ``schema_json`` row comes to the driver: plans are
    built from it, and a declared schema is configuration of bounded size.
    """
    rows = (
        table_schemas.where(F.col("table_spec") == F.lit(table_spec))
        .select("schema_json")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise SchemaNotReadable(f"expected one declared schema for {table_spec}, found {len(rows)}")
    return parse_declared_schema(table_spec, rows[0]["schema_json"])


def parse_declared_schema(table_spec: str, schema_json: str) -> DeclaredSchema:
    """A ``DeclaredSchema`` from its JSON text; raises ``SchemaNotReadable`` on a bad field."""
    try:
        fields = json.loads(schema_json)
    except (TypeError, ValueError) as exc:
        raise SchemaNotReadable(f"declared schema of {table_spec} is not JSON") from exc
    return DeclaredSchema(table_spec, _fields(fields, table_spec))


def _fields(items, table_spec: str) -> tuple[DeclaredField, ...]:
    if not isinstance(items, list):
        raise SchemaNotReadable(f"declared schema of {table_spec}: a field list is not a list")
    out = []
    for item in items:
        if not isinstance(item, dict) or any(item.get(k) is None for k in ("name", "type", "mode")):
            raise SchemaNotReadable(f"declared schema of {table_spec} has an {INVALID_FIELD}")
        nested: tuple[DeclaredField, ...] = ()
        if item["type"] == RECORD:
            nested = _fields(item.get("fields") or [], table_spec)
        out.append(DeclaredField(str(item["name"]), str(item["type"]), str(item["mode"]), nested))
    return tuple(out)
