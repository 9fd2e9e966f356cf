"""Failsafe envelopes: each message carries its original, its current payload and an error.

An envelope row keeps the untouched message (``original_payload``,
``original_attributes``), the payload decoded as text (``payload``), the time of
the element (``event_time``) and, once a step fails, ``error_message`` and
``stacktrace``.  Failsafe steps never drop or raise: they fill the error columns
and callers route rows with ``split_outcomes`` / ``successes`` / ``failures``.

A step that fails overwrites any earlier error; the original is never changed,
so dead letters always hold the message as it was delivered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.fence import fence
from sluice.functions.jsontext import parse_error_text, with_parsed_object
from sluice.functions.text import utf8_text
from sluice.operators.schema_check import RecordCheck

ENVELOPE_COLUMNS = (
    "original_payload",
    "original_attributes",
    "payload",
    "error_message",
    "stacktrace",
    "event_time",
)

PARSE_TRACE = "parse_json_failsafe: payload is not a JSON object"
CHECK_TRACE = "check_against_schema: record does not fit the table"

SUCCESS = "success"
FAILURE = "failure"


def wrap_messages(messages: DataFrame, time_column: str = "publish_time") -> DataFrame:
    """Wrap delivered messages in envelopes: original message plus payload as UTF-8 text.

    Keeps the message's other columns (``message_id``, ``topic``, ...).  Invalid
    UTF-8 is repaired with U+FFFD; a null payload stays null.
    """
    extra = [c for c in messages.columns if c not in ("payload", "attributes", time_column)]
    return messages.select(
        *extra,
        F.col(time_column).alias("event_time"),
        F.col("payload").alias("original_payload"),
        F.col("attributes").alias("original_attributes"),
        utf8_text(F.col("payload")).alias("payload"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("string").alias("stacktrace"),
    )


def fail_where(envelopes: DataFrame, failed: Column, message: Column, trace: Column | str) -> DataFrame:
    """Set the error of rows where ``failed`` holds, overwriting earlier errors."""
    trace_col = trace if isinstance(trace, Column) else F.lit(trace)
    return envelopes.withColumns(
        {
            "error_message": F.when(failed, message).otherwise(F.col("error_message")),
            "stacktrace": F.when(failed, trace_col).otherwise(F.col("stacktrace")),
        }
    )


def parse_failsafe(envelopes: DataFrame) -> DataFrame:
    """Parse each envelope's payload into ``record`` (a VARIANT JSON object).

    Rows whose payload is not a JSON object get ``record`` null and the error
    text ``Failed to serialize json to table row: <payload>`` (``null`` for a
    null payload).  Rows that already failed an earlier step are left failed.
    """
    already_failed = F.col("error_message").isNotNull()
    parsed = with_parsed_object(
        envelopes, F.when(~already_failed, F.col("payload")), "record"
    )
    # Only the parse is fenced; the error text is cheap to recompute in a filter.
    return fail_where(
        fence(parsed, ["record"]),
        ~already_failed & F.col("record").isNull(),
        parse_error_text(F.col("payload")),
        PARSE_TRACE,
    )


def parse_strict(envelopes: DataFrame) -> DataFrame:
    """Parse payloads and fail the whole job on the first one that is not a JSON object."""
    parsed = fence(with_parsed_object(envelopes, F.col("payload"), "record"), ["record"])
    # The failure sits in a filter so that no projection can prune it away.
    return parsed.where(
        F.when(F.col("record").isNull(), F.raise_error(parse_error_text(F.col("payload")))).otherwise(F.lit(True))
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Wrap then parse: the failsafe message-to-record step."""
    return parse_failsafe(wrap_messages(messages))


def check_records(
    parsed: DataFrame,
    checks: Mapping[str, RecordCheck] | RecordCheck,
    topic_column: str = "topic",
    typed: str | None = None,
) -> DataFrame:
    """Add ``reason`` and ``location``: the first refusal of each parsed record.

    ``checks`` is one ``RecordCheck`` for all rows, or one per topic; each
    per-topic check only sees its own topic's records.  Rows of a topic with no
    check, and rows without a record, get null reason.  With ``typed`` set (a
    single check only), a struct column of that name holds the table row of
    each fitting record.
    """
    if isinstance(checks, RecordCheck):
        return checks.check(parsed, "record", typed=typed)
    if typed:
        raise ValueError("typed rows need a single check: each topic's table has its own columns")
    out = parsed
    plans, temporary, reasons, locations = [], [], [], []
    for i, (topic, check) in enumerate(checks.items()):
        masked = f"__record_{i}"
        out = out.withColumn(masked, F.when(F.col(topic_column) == F.lit(topic), F.col("record")))
        steps, temp = check._steps(masked, None, f"t{i}", f"__reason_{i}", f"__location_{i}")
        plans.append(steps)
        temporary += temp + [masked, f"__reason_{i}", f"__location_{i}"]
        reasons.append(F.col(f"__reason_{i}"))
        locations.append(F.col(f"__location_{i}"))
    # The topics' checks are independent: step i of every topic goes into one projection.
    for i in range(max((len(p) for p in plans), default=0)):
        merged: dict[str, Column] = {}
        for steps in plans:
            if i < len(steps):
                merged.update(steps[i])
        out = out.withColumns(merged)
    null = F.lit(None).cast("string")
    finished = {"reason": F.coalesce(*reasons, null), "location": F.coalesce(*locations, null)}
    out = out.withColumns(finished).drop(*temporary)
    # One fence for all topics: later filters see finished reasons, never the checks.
    return fence(out, ["reason", "location"])


def outcome(parsed_and_checked: DataFrame) -> Column:
    """``parse_error``, the refusal reason, or ``inserted``."""
    return (
        F.when(F.col("record").isNull(), F.lit("parse_error"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .otherwise(F.lit("inserted"))
    )


def fail_refused(checked: DataFrame) -> DataFrame:
    """Turn records with a refusal reason into failures whose error is the reason."""
    refused = F.col("reason").isNotNull() & F.col("error_message").isNull()
    return fail_where(checked, refused, F.col("reason"), CHECK_TRACE)


def split_outcomes(envelopes: DataFrame) -> DataFrame:
    """Tag every envelope ``success`` (no error) or ``failure``: each row gets one side."""
    return envelopes.withColumn(
        "side", F.when(F.col("error_message").isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILURE))
    )


def successes(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(F.col("error_message").isNull())


def failures(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(F.col("error_message").isNotNull())


def union_failures(*parts: DataFrame) -> DataFrame:
    """Bag union of failure outputs, matched by column name; repeats are kept."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
