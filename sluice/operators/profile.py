"""Which fields payloads really carry, down to any depth, and how that compares with declared tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.jsontext import (
    ARRAY,
    BOOLEAN,
    NULL,
    NUMBER_KINDS,
    OBJECT,
    STRING,
    VARIANT_ARRAY,
    VARIANT_OBJECT,
    json_kind,
)

JSON_TYPES = {OBJECT: "object", ARRAY: "array", STRING: "string", BOOLEAN: "boolean", NULL: "null"} | dict.fromkeys(NUMBER_KINDS, "number")
_NODES = "array<struct<path:string,value:variant,key:boolean>>"
_FOUND = "array<struct<path:string,json_type:string>>"


def json_type(value: Column) -> Column:
    """The JSON name of a VARIANT value's type."""
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.element_at(names, json_kind(value))


def _node(path: Column, value: Column, key: bool) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), F.lit(key).alias("key"))


def _below(node: Column) -> Column:
    """What an object or array holds: values of keys under their own paths, elements under the array's."""
    entries = F.map_entries(F.try_variant_get(node["value"], "$", VARIANT_OBJECT))
    elements = F.try_variant_get(node["value"], "$", VARIANT_ARRAY)
    keyed = F.transform(entries, lambda e: _node(F.concat_ws(".", node["path"], e["key"]), e["value"], True))
    return F.coalesce(keyed, F.transform(elements, lambda e: _node(node["path"], e, False)), F.array().cast(_NODES))


def field_paths(record: Column, text: Column) -> Column:
    """Each path in a JSON object once with each type it has there: an array of ``path`` and ``json_type``.

    A path is made of keys joined by dots; keys of objects inside arrays come under the array's path.  The
    object is walked one level at a time; the brackets in its ``text`` are at least as many as its levels.
    """

    def one_level_down(state: Column, _: Column) -> Column:
        nodes = F.flatten(F.transform(state["open"], _below))
        keys = F.transform(F.filter(nodes, lambda n: n["key"]), lambda n: F.struct(n["path"], json_type(n["value"]).alias("json_type")))
        deeper = F.filter(nodes, lambda n: json_kind(n["value"]).isin(OBJECT, ARRAY))
        return F.struct(F.array_union(state["found"], keys).alias("found"), deeper.alias("open"))

    top = F.array(_node(F.lit(None).cast("string"), record, False))
    start = F.struct(F.array().cast(_FOUND).alias("found"), top.alias("open"))
    return F.aggregate(F.sequence(F.lit(1), F.regexp_count(text, F.lit(r"[\[{]"))), start, one_level_down, lambda state: state["found"])


def profile_fields(parsed: DataFrame, declared: DataFrame) -> DataFrame:
    """Messages per topic, path and JSON type, compared with the paths declared for the topic.

    ``parsed`` holds ``topic``, ``record`` and its text ``payload``; ``declared`` holds ``topic`` and ``path``.
    Paths are compared ignoring case.  Declared paths that no message carries are listed with 0 messages.
    """
    found = parsed.where(F.col("record").isNotNull()).select("topic", F.explode(field_paths(F.col("record"), F.col("payload"))).alias("_field"))
    counted = found.groupBy("topic", "_field").agg(F.count(F.lit(1)).alias("messages")).select("topic", "_field.*", "messages")
    counted = counted.withColumn("_lower", F.lower("path"))
    known = declared.select("topic", F.lower("path").alias("_lower"), F.lit(True).alias("_known")).distinct()
    unsent = declared.withColumn("_lower", F.lower("path")).join(counted, ["topic", "_lower"], "left_anti")
    carried = counted.join(known, ["topic", "_lower"], "left")
    return carried.select("topic", "path", "json_type", "messages", F.coalesce("_known", F.lit(False)).alias("declared")).unionByName(
        unsent.select("topic", "path", F.lit(None).cast("string").alias("json_type"), F.lit(0).cast("long").alias("messages"), F.lit(True).alias("declared"))
    )
