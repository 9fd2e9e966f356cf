"""Reports over the message feed: wrap, parse, check, type and shape failures.

Each function takes ``(spark, folder)``, reads the service tables in that folder
and returns a DataFrame.  None of them shuffles except the summaries and the
de-duplication, which aggregate with a map-side partial step first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.jsontext import object_text
from sluice.operators import deadletter as dl
from sluice.operators import envelope as env
from sluice.operators.declared_schema import declared_fields
from sluice.operators.dedupe import dedupe_messages
from sluice.operators.profile import profile_fields
from sluice.plans.inputs import ACCOUNTS_TOPIC_SUFFIX, Inputs

ACCOUNTS_TABLE = "lumen-data-dev:ingest.accounts"

# The feed without redelivered copies (copies are identical rows), as plain SQL.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT topic, message_id, publish_time, ordering_key, attributes, payload FROM inbound_messages
"""

# Attribute maps as key-sorted entry lists, never null, as plain SQL.
ATTRIBUTE_ENTRIES_SQL = """
SELECT message_id, list_sort(coalesce(map_entries(attributes), [])) AS entries FROM inbound_messages
"""


def wrap_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message in an envelope: untouched original plus payload text."""
    wrapped = env.wrap_messages(Inputs(spark, folder).messages)
    return wrapped.select(
        "message_id",
        "topic",
        "event_time",
        "original_payload",
        "original_attributes",
        "payload",
        "error_message",
        "stacktrace",
    )


def parse_json_failsafe(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload parsed into a JSON record, or kept with its parse error."""
    parsed = env.messages_to_records(Inputs(spark, folder).messages)
    return parsed.select(
        "message_id",
        "topic",
        "event_time",
        F.col("payload").alias("payload_text"),
        object_text(F.col("record")).alias("record"),
        F.col("record").isNotNull().alias("ok"),
        "error_message",
    )


def parse_json_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Account-update payloads parsed; the job fails on the first one that is not an object."""
    inputs = Inputs(spark, folder)
    messages = inputs.topic_messages(inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX))
    parsed = env.parse_strict(env.wrap_messages(messages))
    return parsed.select("message_id", object_text(F.col("record")).alias("record"))


def checked_feed(inputs: Inputs, messages: DataFrame | None = None) -> DataFrame:
    """Parsed envelopes with the first refusal reason against each topic's table."""
    msgs = inputs.messages if messages is None else messages
    return env.check_records(env.messages_to_records(msgs), inputs.topic_checks())


def check_against_schema(spark: SparkSession, folder: str) -> DataFrame:
    """First refusal reason (or none) of every parsed record against its topic's table."""
    checked = checked_feed(Inputs(spark, folder))
    return checked.where(F.col("record").isNotNull()).select(
        "message_id", "topic", "event_time", "reason", "location"
    )


def account_envelopes(inputs: Inputs) -> DataFrame:
    """Account-update messages parsed, checked against the accounts table, failures marked."""
    topic = inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX)
    parsed = env.messages_to_records(inputs.topic_messages(topic))
    return env.fail_refused(env.check_records(parsed, inputs.check(ACCOUNTS_TABLE)))


def messages_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account-update messages as typed accounts rows, or failed envelopes."""
    inputs = Inputs(spark, folder)
    check = inputs.check(ACCOUNTS_TABLE)
    topic = inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX)
    parsed = env.messages_to_records(inputs.topic_messages(topic))
    checked = env.fail_refused(check.check(parsed, "record", typed="_row"))
    return checked.select(
        "message_id",
        "event_time",
        "original_payload",
        "error_message",
        *[F.col("_row")[n].alias(n) for n in check.schema.names],
    )


def split_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each account-update envelope tagged with exactly one side: success or failure."""
    routed = env.split_outcomes(account_envelopes(Inputs(spark, folder)))
    return routed.select("message_id", "event_time", "side")


def refused_accounts(inputs: Inputs) -> DataFrame:
    """Account-update records that parse but that the accounts table would refuse."""
    topic = inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX)
    parsed = env.messages_to_records(inputs.topic_messages(topic))
    checked = env.check_records(parsed, inputs.check(ACCOUNTS_TABLE))
    return checked.where(F.col("record").isNotNull() & F.col("reason").isNotNull())


def account_insert_envelopes(inputs: Inputs) -> DataFrame:
    return dl.wrap_insert_errors(refused_accounts(inputs))


def wrap_insert_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Refused account records as string envelopes with a structured error."""
    return account_insert_envelopes(Inputs(spark, folder)).select(
        "original", "payload", "error_message", "reason", "stacktrace", "event_time"
    )


def union_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Parse failures and table refusals of account updates in one bag."""
    inputs = Inputs(spark, folder)
    topic = inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX)
    parsed = env.messages_to_records(inputs.topic_messages(topic))
    checked = env.check_records(parsed, inputs.check(ACCOUNTS_TABLE))
    unparsed = F.col("record").isNull()
    return checked.where(unparsed | F.col("reason").isNotNull()).select(
        F.when(unparsed, "parse").otherwise("insert").alias("source"),
        "message_id",
        "event_time",
        F.when(unparsed, F.col("error_message")).otherwise(F.col("reason")).alias("error_message"),
    )


def ingest_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and outcome: loaded, parse error, or refusal reason."""
    checked = checked_feed(Inputs(spark, folder))
    return (
        checked.select("topic", env.outcome(checked).alias("outcome"))
        .groupBy("topic", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def outcomes_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, ``origin`` attribute and outcome, to find producers whose payloads are refused."""
    checked = checked_feed(Inputs(spark, folder))
    origin = F.try_element_at("original_attributes", F.lit("origin"))
    return (
        checked.select("topic", origin.alias("origin"), env.outcome(checked).alias("outcome"))
        .groupBy("topic", "origin", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def declared_schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every declared schema with its Spark type; unreadable schemas flagged."""
    return declared_fields(Inputs(spark, folder).schemas)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that each topic's payloads carry, with their types, against the topic's declared table."""
    inputs = Inputs(spark, folder)
    tables = spark.createDataFrame(list(inputs.topic_tables().items()), "topic string, table_spec string")
    declared = declared_fields(inputs.schemas).where("error IS NULL").join(tables, "table_spec").select("topic", "path")
    return profile_fields(env.messages_to_records(inputs.messages), declared)


def attributes_to_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's attributes as a key-sorted list of ``{key, value}`` entries."""
    messages = Inputs(spark, folder).messages
    return messages.select("message_id", dl.attribute_entries(F.col("attributes")).alias("entries"))


def failed_messages(inputs: Inputs, messages: DataFrame | None = None) -> DataFrame:
    parsed = env.messages_to_records(inputs.messages if messages is None else messages)
    return env.failures(parsed)


def message_deadletter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that failed to parse, as a dead-letter row."""
    return dl.message_deadletter_rows(failed_messages(Inputs(spark, folder)))


def string_deadletter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused account record's string envelope, as a dead-letter row."""
    return dl.string_deadletter_rows(account_insert_envelopes(Inputs(spark, folder)))


def deadletter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused account record's string envelope, as a dead-letter message."""
    return dl.deadletter_messages(account_insert_envelopes(Inputs(spark, folder)))


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with redelivered copies removed: one row per (topic, message_id)."""
    deduped = dedupe_messages(Inputs(spark, folder).messages)
    return deduped.select("topic", "message_id", "publish_time", "ordering_key", "attributes", "payload")
