"""Copy a table by way of a topic: its rows as JSON messages, ingested into a new typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import convert as cv
from sluice.operators import deadletter as dl
from sluice.plans.export import EXPORT_JOB
from sluice.plans.streams import ACCOUNTS_TABLE, Run, new_run
from sluice.sinks.deadletters import append_deadletters
from sluice.sinks.tables import WRITE_EMPTY, resolve_deadletter_table
from sluice.sinks.topics import publish_documents
from sluice.sources.messages import subscription_stream
from sluice.streaming.ingest import IngestTarget, start_ingest

ACCOUNTS_COPY = f"{ACCOUNTS_TABLE}_copy"


class RowsLost(RuntimeError):
    """A copy and its dead letters hold another number of rows than their source."""


def copy_through_topic(run: Run, rows: DataFrame, topic: str, target: IngestTarget) -> dict[str, int]:
    """Publish ``rows`` to ``topic`` and load the topic into ``target``, which must not hold rows yet.

    Rows that JSON cannot carry and rows that the target's schema refuses go to its dead-letter table.
    Returns how many rows were ``copied`` and how many ``refused``; fails if that is not all of them.
    """
    rejects = resolve_deadletter_table(target.deadletter_table, target.output_table)
    staged = run.path("documents")
    cv.rows_to_json_failsafe(rows).write.parquet(staged)
    documents = run.spark.read.parquet(staged)
    publish_documents(documents.where("ok").select("document"), run.topic(topic), topic)
    messages = subscription_stream(run.spark, run.topic(topic), topic)
    start_ingest(messages, run.warehouse, target, run.path("checkpoints/copy")).awaitTermination()
    envelopes = cv.stringify_original(documents.where("NOT ok")).withColumn("event_time", F.current_timestamp())
    append_deadletters(run.warehouse, rejects, dl.string_deadletter_rows(envelopes))
    counts = {"copied": run.warehouse.read(target.output_table).count(), "refused": run.warehouse.read(rejects).count()}
    if sum(counts.values()) != documents.count():
        raise RowsLost(f"{documents.count()} rows were published or refused, but the tables hold {counts}")
    return counts


def copy_table_through_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table published to the export job's topic and loaded into a new table: the copy."""
    run = new_run(spark, folder)
    topic = run.inputs.job(EXPORT_JOB)["output_topic"]
    target = IngestTarget(ACCOUNTS_COPY, run.inputs.schema(ACCOUNTS_TABLE), write_disposition=WRITE_EMPTY)
    copy_through_topic(run, run.inputs.accounts, topic, target)
    return run.warehouse.read(ACCOUNTS_COPY)
