"""Error-log entries ``{message, stacktrace, data}`` as JSON lines, both ways.

Encoding writes exactly the three keys, a null stack trace as JSON ``null``,
and ``data`` as a string.  Decoding accepts a line that is exactly one JSON
object whose ``message`` is a string and whose ``data`` is present and not
null; ``stacktrace`` may be absent or null.  ``data`` (and a stack trace that
is not a string) comes back as the string itself, or as the JSON text of any
other value.  Lines that are not valid
entries are flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.fence import fence
from sluice.functions.jsontext import NULL, STRING, json_kind, variant_text, with_exact_object

ENTRY_OPTIONS = {"ignoreNullFields": "false"}


def encode_entries(entries: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One JSON line per entry with keys message, stacktrace, data (nulls written out)."""
    line = F.to_json(
        F.struct(
            F.col("message").cast("string").alias("message"),
            F.col("stacktrace").cast("string").alias("stacktrace"),
            F.col("data").cast("string").alias("data"),
        ),
        ENTRY_OPTIONS,
    )
    return entries.select(*keep, line.alias("json"))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$['{name}']", "variant")


def _text_or_json(value: Column, kind: Column) -> Column:
    """A JSON string's own text; any other value as its JSON text; null stays null."""
    return (
        F.when(kind == F.lit(NULL), F.lit(None).cast("string"))
        .when(kind == F.lit(STRING), variant_text(value))
        .otherwise(F.to_json(value))
    )


def decode_entries(lines: DataFrame, line_column: str = "line", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decode JSON lines into ``valid, message, stacktrace, data`` (nulls when not valid)."""
    parsed = fence(with_exact_object(lines, F.col(line_column), "__entry"), ["__entry"])
    obj = F.col("__entry")
    parts = parsed.select(
        *keep,
        obj.alias("__entry"),
        _field(obj, "message").alias("__message"),
        _field(obj, "stacktrace").alias("__stacktrace"),
        _field(obj, "data").alias("__data"),
    )
    kinds = parts.withColumns(
        {
            "__mk": json_kind(F.col("__message")),
            "__sk": json_kind(F.col("__stacktrace")),
            "__dk": json_kind(F.col("__data")),
        }
    )
    valid = F.col("__entry").isNotNull() & (F.col("__mk") == F.lit(STRING)) & (F.col("__dk") != F.lit(NULL))
    data_text = _text_or_json(F.col("__data"), F.col("__dk"))
    out = kinds.select(
        *keep,
        valid.alias("valid"),
        F.when(valid, variant_text(F.col("__message"))).alias("message"),
        F.when(valid, _text_or_json(F.col("__stacktrace"), F.col("__sk"))).alias("stacktrace"),
        F.when(valid, data_text).alias("data"),
    )
    return fence(out, ["valid"])
