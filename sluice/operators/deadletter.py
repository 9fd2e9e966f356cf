"""Shape failures into dead-letter rows and dead-letter messages.

Dead-letter table columns (one row per failed element):

=================  ========================================  =====================
column             parse failure of a message                refused record
=================  ========================================  =====================
timestamp          element time cut to milliseconds          same
payloadString      original payload as UTF-8 text            the re-serialized record
payloadBytes       original payload bytes                    UTF-8 of that text
attributes         sorted ``{key, value}`` list, never null  null
errorMessage       parse error text                          error JSON
stacktrace         step that failed                          null
=================  ========================================  =====================

Dead letters always hold the *original* value, never the current payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.jsontext import object_text
from sluice.functions.text import utf8_bytes, utf8_text
from sluice.functions.timetext import deadletter_time_text, to_millis

ENTRY_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

DEADLETTER_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("payloadString", T.StringType()),
        T.StructField("payloadBytes", T.BinaryType()),
        T.StructField("attributes", ENTRY_TYPE),
        T.StructField("errorMessage", T.StringType()),
        T.StructField("stacktrace", T.StringType()),
    ]
)
DEADLETTER_COLUMNS = tuple(f.name for f in DEADLETTER_SCHEMA.fields)

# Attribute keys of a dead-letter message.
FAILED_MESSAGES = "total-failed-messages"
TIMESTAMP_ATTRIBUTE = "timestamp"
ERROR_ATTRIBUTE = "errorMessage"

INSERT_ERROR_MESSAGE = "record does not fit the table schema"


def attribute_entries(attributes: Column) -> Column:
    """Attribute map as ``{key, value}`` structs sorted by key; null or empty maps give ``[]``.

    Sorting is by code point (Spark compares strings by UTF-8 bytes), so
    ``Content-Type`` sorts before ``note``.  Storing a list instead of a map
    means a new attribute key needs no table schema change.
    """
    entries = F.array_sort(F.map_entries(attributes)).cast(ENTRY_TYPE)
    return F.coalesce(entries, F.array().cast(ENTRY_TYPE))


def message_deadletter_rows(envelopes: DataFrame) -> DataFrame:
    """Failed message envelopes as dead-letter rows (original payload and attributes)."""
    return envelopes.select(
        to_millis(F.col("event_time")).alias("timestamp"),
        utf8_text(F.col("original_payload")).alias("payloadString"),
        F.col("original_payload").alias("payloadBytes"),
        attribute_entries(F.col("original_attributes")).alias("attributes"),
        F.col("error_message").alias("errorMessage"),
        F.col("stacktrace"),
    )


def string_deadletter_rows(envelopes: DataFrame) -> DataFrame:
    """Failed string envelopes as dead-letter rows: original text, its UTF-8 bytes, no attributes."""
    return envelopes.select(
        to_millis(F.col("event_time")).alias("timestamp"),
        F.col("original").alias("payloadString"),
        utf8_bytes(F.col("original")).alias("payloadBytes"),
        F.lit(None).cast(ENTRY_TYPE).alias("attributes"),
        F.col("error_message").alias("errorMessage"),
        F.col("stacktrace"),
    )


def deadletter_messages(envelopes: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Failed string envelopes as messages for a dead-letter topic.

    ``payload`` is the UTF-8 of the original; attributes carry ``timestamp``
    (UTC, ``yyyy-MM-dd HH:mm:ss.SSSSSS`` of the millisecond time) and, when
    there is one, ``errorMessage``.  The stack trace is dropped.  Spark counts the
    messages as they are made, as the observed metric ``total-failed-messages``.
    """
    attrs = F.map_filter(
        F.create_map(
            F.lit(TIMESTAMP_ATTRIBUTE),
            deadletter_time_text(F.col("event_time")),
            F.lit(ERROR_ATTRIBUTE),
            F.col("error_message"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return envelopes.select(
        utf8_bytes(F.col("original")).alias("payload"),
        attrs.alias("attributes"),
    ).observe(observation or "deadletter-messages", F.count(F.lit(1)).alias(FAILED_MESSAGES))


def insert_error_json(reason: Column, location: Column, message: Column | None = None) -> Column:
    """Structured refusal as JSON text ``{"reason", "location", "message"}``."""
    msg = message if message is not None else F.concat_ws(
        " ", F.lit(INSERT_ERROR_MESSAGE + ":"), reason, F.lit("at"), location
    )
    return F.to_json(
        F.struct(reason.alias("reason"), location.alias("location"), msg.alias("message")),
        {"ignoreNullFields": "false"},
    )


def wrap_insert_errors(refused: DataFrame) -> DataFrame:
    """String envelopes of refused records: original = payload = the record as JSON.

    Input rows carry ``record`` (VARIANT), ``reason``, ``location`` and
    ``event_time``.  The record is re-serialized, so the envelope holds no
    message attributes; the error is structured JSON and there is no trace.
    """
    record_text = object_text(F.col("record"))
    return refused.select(
        record_text.alias("original"),
        record_text.alias("payload"),
        insert_error_json(F.col("reason"), F.col("location")).alias("error_message"),
        F.col("reason"),
        F.lit(None).cast("string").alias("stacktrace"),
        F.col("event_time"),
    )
