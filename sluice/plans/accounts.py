"""What happened to the accounts: every version they had, and what an update run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utf8_bytes
from sluice.operators import convert as cv
from sluice.operators.changes import changed_rows
from sluice.plans import streams
from sluice.sinks.topics import publish_payloads
from sluice.sources.messages import read_topic_batch, subscription_stream
from sluice.streaming.history import HistoryTable
from sluice.streaming.upsert import CurrentTable, start_updates

EXPORT_JOB = "accounts-export"


def accounts_with_history(run: streams.Run) -> HistoryTable:
    """The accounts table keeping every version, of which ``account_rows`` are the oldest."""
    schema = run.inputs.schema(streams.ACCOUNTS_TABLE).struct_type()
    table = HistoryTable(run.warehouse, streams.ACCOUNTS_TABLE, schema, "id")
    table.create(run.inputs.accounts)
    return table


def record_versions(run: streams.Run, table: HistoryTable, after_output=None):
    """Start adding the account updates published so far as versions; returns without waiting."""
    topic = run.inputs.job(streams.LIVE_JOB)["input_topic"]
    stream = subscription_stream(run.spark, run.topic(topic), topic)
    target = streams.target_of(run, streams.LIVE_JOB)
    return start_updates(stream, table.append, run.warehouse, target, run.path("checkpoints/accounts-history"), after_output)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each account with the time span in which it was valid."""
    run = streams.new_run(spark, folder)
    table = accounts_with_history(run)
    streams.publish_feed(run, run.inputs.job(streams.LIVE_JOB)["input_topic"])
    streams.run_to_end(record_versions(run, table))
    return table.read()


def publish_changes(run: streams.Run, table: CurrentTable) -> str:
    """Publish each account that differs from ``account_rows`` once; returns the topic's folder.

    The payload is the account's JSON form; attributes say what changed.
    """
    topic = run.inputs.job(EXPORT_JOB)["output_topic"]
    changed = changed_rows(run.inputs.accounts, table.updated_rows(), "id")
    columns = F.to_json("changed_columns")
    attributes = F.map_filter(
        F.create_map(F.lit("change"), F.col("change"), F.lit("changed_columns"), columns), lambda name, value: value.isNotNull()
    )
    document = cv.row_json(changed, table.schema.names)
    publish_payloads(changed.select(utf8_bytes(document).alias("payload"), attributes.alias("attributes")), run.topic(topic), topic)
    return run.topic(topic)


def publish_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that an update run really changed, published to the export topic and read back."""
    run = streams.new_run(spark, folder)
    table = streams.current_accounts(run)
    streams.publish_feed(run, run.inputs.job(streams.LIVE_JOB)["input_topic"])
    streams.run_to_end(streams.upsert_accounts(run, table))
    back = read_topic_batch(spark, publish_changes(run, table))
    document = F.make_valid_utf8(F.col("payload").cast("string"))
    return back.select(
        F.get_json_object(document, "$.id").cast("bigint").alias("id"),
        F.col("attributes")["change"].alias("change"),
        F.from_json(F.col("attributes")["changed_columns"], "array<string>").alias("changed_columns"),
        document.alias("document"),
    )
