"""Jobs driven by the configuration table: user transforms and the all-jobs runner."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import envelope as env
from sluice.operators.convert import rows_to_json_failsafe
from sluice.operators.transform import TRANSFORM_ERROR_PREFIX, python_transform, transform_payload
from sluice.plans.export import ACCOUNTS_VIEW, job_source
from sluice.plans.jobs import validate_jobs
from sluice.plans.streams import (
    ACCOUNTS_TABLE,
    LIVE_JOB,
    run_to_end,
    new_run,
    publish_feed,
    stage_accounts,
    target_of,
)
from sluice.sinks.deadletters import append_deadletters
from sluice.sinks.tables import resolve_deadletter_table, write_table
from sluice.sinks.topics import publish_documents
from sluice.sources.messages import keep, spread, subscription_stream, topic_folder
from sluice.streaming.ingest import deadletter_rows, for_outputs, main_rows, start_ingest, write_main


def unwrap_single_object(text: str) -> str:
    """Example user function: unwrap ``[{...}]`` to ``{...}``; blank payloads are an error."""
    stripped = text.strip()
    if not stripped:
        raise ValueError("blank payload")
    if stripped.startswith("["):
        items = json.loads(stripped)
        if isinstance(items, list) and len(items) == 1 and isinstance(items[0], dict):
            return json.dumps(items[0], ensure_ascii=False)
    return text


def transformed_envelopes(messages: DataFrame) -> DataFrame:
    """Messages wrapped, passed through the user function, then parsed."""
    return env.parse_failsafe(transform_payload(env.wrap_messages(messages), python_transform(unwrap_single_object)))


def transform_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every message after the user function: new payload, or the function's error."""
    from sluice.plans.inputs import Inputs

    out = transform_payload(env.wrap_messages(Inputs(spark, folder).messages), python_transform(unwrap_single_object))
    return out.select(
        "message_id",
        "topic",
        "event_time",
        "payload",
        F.col("error_message").isNull().alias("ok"),
        "error_message",
        "stacktrace",
    )


def ingest_with_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The live accounts ingest with the user function first: messages per outcome."""
    run = new_run(spark, folder)
    stage_accounts(run)
    target = target_of(run, LIVE_JOB)
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    parsed = transformed_envelopes(spread(run.inputs.topic_messages(topic)))
    checked = keep(for_outputs(run.inputs.check(ACCOUNTS_TABLE).check(parsed, "record", typed="row")))
    try:
        write_main(run.warehouse, target, main_rows(checked, keep_time=True))
        table = resolve_deadletter_table(target.deadletter_table, target.output_table)
        append_deadletters(run.warehouse, table, deadletter_rows(checked))
        outcome = (
            F.when(F.col("error_message").startswith(TRANSFORM_ERROR_PREFIX), F.lit("transform_error"))
            .when(F.col("error_message").isNotNull(), F.lit("parse_error"))
            .when(F.col("reason").isNotNull(), F.col("reason"))
            .otherwise(F.lit("inserted"))
        )
        counts = checked.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages")).collect()
    finally:
        checked.unpersist()
    return spark.createDataFrame([tuple(r) for r in counts], "outcome string, messages bigint")


def run_configured_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Start every valid job from the configuration table; refuse the invalid ones.

    Topic and subscription jobs run as streaming queries, one after another, to
    the end of the feed; table and query jobs write their source to their output
    table and publish documents to their output topic.  One row per job.
    """
    run = new_run(spark, folder)
    stage_accounts(run)
    run.inputs.accounts.createOrReplaceTempView(ACCOUNTS_VIEW)
    checks = {r["job_name"]: r.asDict() for r in validate_jobs(run.inputs.jobs).collect()}
    results = []
    published: dict[str, str] = {}
    for name in sorted(checks):
        check = checks[name]
        if check["error"] is not None:
            results.append((name, "refused", check["error"]))
            continue
        job = run.inputs.job(name)
        if check["source_kind"] in ("topic", "subscription"):
            topic = job["input_topic"]
            if topic not in published:
                published[topic] = publish_feed(run, topic)
            stream = subscription_stream(spark, published[topic], topic)
            # One job at a time: jobs sharing a dead-letter table never commit into it together.
            run_to_end(start_ingest(stream, run.warehouse, target_of(run, name), run.path(f"checkpoints/{name}")))
        else:
            rows = job_source(run.inputs, name, run.warehouse)
            write_table(run.warehouse, job["output_table_spec"], rows, job["write_disposition"], job["create_disposition"])
            if job.get("output_topic"):
                docs = rows_to_json_failsafe(rows, key="id").where(F.col("ok")).select("document")
                publish_documents(docs, topic_folder(run.path("topics"), job["output_topic"]), job["output_topic"])
        results.append((name, "finished", None))
    return spark.createDataFrame(results, "job_name string, status string, error string")
