"""Ingest jobs end to end: topics, subscriptions, streaming loads and sinks.

The message feed is published into one topic folder per topic; jobs read it
with Structured Streaming (``availableNow`` runs process everything present
and stop) or as a bounded batch.  Warehouse tables and checkpoints live in
fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from sluice.operators import deadletter as dl
from sluice.operators import envelope as env
from sluice.operators.deadletter import DEADLETTER_COLUMNS, DEADLETTER_SCHEMA
from sluice.operators.declared_schema import DeclaredSchema
from sluice.operators.dedupe import dedupe_message_stream
from sluice.plans import feed
from sluice.plans.inputs import ACCOUNTS_TOPIC_SUFFIX, Inputs
from sluice.plans.jobs import validate_jobs
from sluice.session import new_run_dir
from sluice.sinks.deadletters import append_deadletters
from sluice.sinks.tables import (
    CREATE_IF_NEEDED,
    CREATE_NEVER,
    WRITE_APPEND,
    WRITE_DISPOSITIONS,
    DispositionError,
    resolve_deadletter_table,
    write_routed as write_routed_rows,
    write_table as write_table_rows,
    write_time_partitioned as write_partitioned_rows,
)
from sluice.sinks.topics import publish_payloads
from sluice.sources.messages import (
    DEFAULT_FILES_PER_TRIGGER,
    keep,
    publish,
    read_topic_batch,
    subscription_stream,
    topic_folder,
    topic_stream,
)
from sluice.sources.tables import TableRef, Warehouse, parse_table_spec
from sluice.streaming.ingest import (
    MAIN,
    IngestTarget,
    checked_batch,
    deadletter_rows,
    ingest_batch,
    main_rows,
    parse_failure_rows,
    refusal_rows,
    start_ingest,
)
from sluice.streaming.upsert import CurrentTable, start_upserts
from sluice.streaming.totals import latest_totals, start_outcome_totals

ACCOUNTS_TABLE = "lumen-data-dev:ingest.accounts"
ACCOUNTS_ERRORS = "lumen-data-dev:ingest.accounts_error_records"
DEADLETTER_TOPIC = "projects/lumen-data-dev/topics/accounts-deadletter"
LIVE_JOB = "accounts-live"
READINGS_JOB = "readings-live"
NOTES_JOB = "notes-backfill"
ROUTED_JOB = "accounts-routed"
READINGS_START = "2026-03-05 00:00:00"
FEED_START = "2026-03-02 00:00:00"
# The load that holds a table's rows from before a job.
STAGED = "staged"


# What the live job's subscription receives, as plain SQL over the feed.
SUBSCRIPTION_SQL = """
SELECT message_id, publish_time AS event_time, attributes, payload
FROM inbound_messages WHERE topic = 'projects/lumen-data-dev/topics/account-updates'
"""

# What the readings topic reader sees from its start time, as plain SQL.
TOPIC_FROM_START_SQL = """
SELECT message_id, publish_time AS event_time, attributes, payload
FROM inbound_messages
WHERE topic = 'projects/lumen-data-dev/topics/sensor-readings'
  AND publish_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

# A table created from its declared schema and loaded with every dead-letter row.
LOADED_DEADLETTERS_SQL = """
SELECT timestamp, payloadString, payloadBytes, attributes, errorMessage, stacktrace FROM error_records
"""

# The disposition matrix: outcome and rows after writing all n account rows.
DISPOSITION_MATRIX_SQL = """
SELECT write_disposition, create_disposition, target_state, outcome,
       factor * (SELECT count(*) FROM account_rows) AS rows_after
FROM (VALUES
  ('WRITE_APPEND', 'CREATE_IF_NEEDED', 'missing', 'created', 1),
  ('WRITE_APPEND', 'CREATE_IF_NEEDED', 'empty', 'written', 1),
  ('WRITE_APPEND', 'CREATE_IF_NEEDED', 'has_rows', 'appended', 2),
  ('WRITE_APPEND', 'CREATE_NEVER', 'missing', 'error', NULL),
  ('WRITE_APPEND', 'CREATE_NEVER', 'empty', 'written', 1),
  ('WRITE_APPEND', 'CREATE_NEVER', 'has_rows', 'appended', 2),
  ('WRITE_TRUNCATE', 'CREATE_IF_NEEDED', 'missing', 'created', 1),
  ('WRITE_TRUNCATE', 'CREATE_IF_NEEDED', 'empty', 'written', 1),
  ('WRITE_TRUNCATE', 'CREATE_IF_NEEDED', 'has_rows', 'replaced', 1),
  ('WRITE_TRUNCATE', 'CREATE_NEVER', 'missing', 'error', NULL),
  ('WRITE_TRUNCATE', 'CREATE_NEVER', 'empty', 'written', 1),
  ('WRITE_TRUNCATE', 'CREATE_NEVER', 'has_rows', 'replaced', 1),
  ('WRITE_EMPTY', 'CREATE_IF_NEEDED', 'missing', 'created', 1),
  ('WRITE_EMPTY', 'CREATE_IF_NEEDED', 'empty', 'written', 1),
  ('WRITE_EMPTY', 'CREATE_IF_NEEDED', 'has_rows', 'error', 1),
  ('WRITE_EMPTY', 'CREATE_NEVER', 'missing', 'error', NULL),
  ('WRITE_EMPTY', 'CREATE_NEVER', 'empty', 'written', 1),
  ('WRITE_EMPTY', 'CREATE_NEVER', 'has_rows', 'error', 1)
) AS cases(write_disposition, create_disposition, target_state, outcome, factor)
"""


@dataclass
class Run:
    """Folders and catalog namespace of one run."""

    inputs: Inputs
    root: str
    warehouse: Warehouse

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def topic(self, topic: str) -> str:
        return topic_folder(self.path("topics"), topic)


def new_run(spark: SparkSession, folder: str) -> Run:
    inputs = Inputs(spark, folder)
    root = new_run_dir(spark, "run")
    wh = Warehouse(spark, f"{root}/warehouse", prefix=f"r{uuid.uuid4().hex[:8]}_")
    return Run(inputs, root, wh)


def publish_feed(run: Run, topic: str) -> str:
    """Publish the feed's messages of ``topic`` into that topic's folder."""
    folder = run.topic(topic)
    publish(run.inputs.topic_messages(topic), folder)
    return folder


def stage_accounts(run: Run) -> None:
    """Make the accounts table hold ``account_rows``, as a load of their own."""
    schema = run.inputs.schema(ACCOUNTS_TABLE).struct_type()
    run.warehouse.create(ACCOUNTS_TABLE, schema)
    run.warehouse.insert(ACCOUNTS_TABLE, run.inputs.accounts, load=STAGED)


def appended_accounts(run: Run) -> DataFrame:
    """Rows of the accounts table that came after ``account_rows``."""
    return run.warehouse.read(ACCOUNTS_TABLE, besides=STAGED)


def target_of(run: Run, job_name: str, **overrides) -> IngestTarget:
    job = run.inputs.job(job_name)
    schema: DeclaredSchema = run.inputs.schema(job["output_table_spec"])
    values = dict(
        output_table=job["output_table_spec"],
        schema=schema,
        deadletter_table=job.get("output_deadletter_table"),
        write_disposition=job["write_disposition"],
        create_disposition=job["create_disposition"],
        partition_type=job.get("partition_type") or "None",
        partition_col=job.get("partition_col"),
        dataset_template=job.get("dataset_template"),
        table_template=job.get("table_template"),
        routed_root=run.path("routed"),
    )
    values.update(overrides)
    return IngestTarget(**values)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- sources -------------------------------------------------------------------


def read_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the live accounts job's subscription receives, read as a stream."""
    run = new_run(spark, folder)
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    stream = subscription_stream(spark, publish_feed(run, topic), topic)
    out = run.path("subscription-out")
    query = (
        stream.select("message_id", F.col("publish_time").alias("event_time"), "attributes", "payload")
        .writeStream.format("parquet")
        .option("checkpointLocation", run.path("checkpoints/subscription"))
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)
    return spark.read.parquet(out)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The readings topic read directly from a start time, with a fresh position."""
    run = new_run(spark, folder)
    topic = run.inputs.job(READINGS_JOB)["input_topic"]
    stream = topic_stream(spark, publish_feed(run, topic), topic, READINGS_START)
    out = run.path("topic-out")
    query = (
        stream.select("message_id", F.col("publish_time").alias("event_time"), "attributes", "payload")
        .writeStream.format("parquet")
        .option("checkpointLocation", run.path(f"checkpoints/topic-{uuid.uuid4().hex[:8]}"))
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)
    return spark.read.parquet(out)


# -- streaming ingest ------------------------------------------------------------


def _live_ingest(
    run: Run,
    with_deadletters: bool,
    after_output=None,
    checkpoint: str | None = None,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    remember: str | None = None,
):
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    folder = run.topic(topic)
    stream = subscription_stream(run.spark, folder, topic, files_per_trigger)
    if remember is not None:
        stream = dedupe_message_stream(stream, remember)
    target = target_of(run, LIVE_JOB)
    return start_ingest(
        stream,
        run.warehouse,
        target,
        checkpoint or run.path("checkpoints/accounts-live"),
        with_deadletters=with_deadletters,
        after_output=after_output,
    )


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live accounts job without dead letters: the rows it appends to the existing table."""
    run = new_run(spark, folder)
    stage_accounts(run)
    publish_feed(run, run.inputs.job(LIVE_JOB)["input_topic"])
    run_to_end(_live_ingest(run, with_deadletters=False))
    return appended_accounts(run)


def ingest_with_deadletter(spark: SparkSession, folder: str) -> DataFrame:
    """The live accounts job with dead letters: the rows its error table receives."""
    run = new_run(spark, folder)
    stage_accounts(run)
    publish_feed(run, run.inputs.job(LIVE_JOB)["input_topic"])
    run_to_end(_live_ingest(run, with_deadletters=True))
    table = resolve_deadletter_table(run.inputs.job(LIVE_JOB).get("output_deadletter_table"), ACCOUNTS_TABLE)
    return run.warehouse.read(table).select(*DEADLETTER_COLUMNS)


def ingest_dedupe_stream(spark: SparkSession, folder: str, remember: str = "3 days") -> DataFrame:
    """The live accounts job with redelivered copies removed first: the rows it appends.

    A message id is remembered for the time ``remember`` after it arrived.
    """
    run = new_run(spark, folder)
    stage_accounts(run)
    publish_feed(run, run.inputs.job(LIVE_JOB)["input_topic"])
    run_to_end(_live_ingest(run, with_deadletters=True, remember=remember))
    return appended_accounts(run)


def current_accounts(run: Run) -> CurrentTable:
    """The accounts table as one current row per account, holding ``account_rows``."""
    table = CurrentTable(run.warehouse, ACCOUNTS_TABLE, run.inputs.schema(ACCOUNTS_TABLE).struct_type(), "id")
    table.create(run.inputs.accounts)
    return table


def upsert_accounts(run: Run, table: CurrentTable, after_output=None, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER):
    """Start merging the account updates published so far; returns without waiting."""
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    stream = subscription_stream(run.spark, run.topic(topic), topic, files_per_trigger)
    return start_upserts(stream, table, target_of(run, LIVE_JOB), run.path("checkpoints/accounts-current"), after_output)


def upsert_latest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table after its updates, each of which replaced the account's row if it was newer."""
    run = new_run(spark, folder)
    table = current_accounts(run)
    publish_feed(run, run.inputs.job(LIVE_JOB)["input_topic"])
    run_to_end(upsert_accounts(run, table))
    return table.read()


def ingest_batch_with_deadletter(spark: SparkSession, folder: str) -> DataFrame:
    """The same ingest over the message table as one bounded batch: rows appended."""
    run = new_run(spark, folder)
    stage_accounts(run)
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    ingest_batch(run.inputs.topic_messages(topic), run.warehouse, target_of(run, LIVE_JOB))
    return appended_accounts(run)


class _Stopped(RuntimeError):
    """Raised by the restart drill to stop a job before its batch is complete."""


def ingest_restart_resume(spark: SparkSession, folder: str, stop_after: str = MAIN) -> DataFrame:
    """Stop the live job in its second batch, after the write of ``stop_after``, restart it, count both tables.

    The feed arrives in two parts, one batch each at least.
    """
    run = new_run(spark, folder)
    stage_accounts(run)
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    messages = run.inputs.topic_messages(topic)
    early = F.pmod(F.xxhash64("message_id"), F.lit(2)) == 0
    for part in (early, ~early):
        publish(messages.where(part), run.topic(topic))
    checkpoint = run.path("checkpoints/accounts-live")

    def stop_in_second(batch_id: int, output: str) -> None:
        if batch_id == 1 and output == stop_after:
            raise _Stopped("stopped before the batch was complete")

    first = _live_ingest(run, True, stop_in_second, checkpoint, files_per_trigger=1)
    try:
        first.awaitTermination()
    except StreamingQueryException as stopped:
        if "stopped before the batch was complete" not in str(stopped):
            raise
    run_to_end(_live_ingest(run, True, None, checkpoint))
    main = appended_accounts(run).count()
    errors = run.warehouse.read(resolve_deadletter_table(None, ACCOUNTS_TABLE)).count()
    return spark.createDataFrame([("main", main), ("deadletter", errors)], "target string, rows bigint")


def _readings_run(spark: SparkSession, folder: str, start: str):
    run = new_run(spark, folder)
    topic = run.inputs.job(READINGS_JOB)["input_topic"]
    stream = topic_stream(spark, publish_feed(run, topic), topic, start)
    target = target_of(run, READINGS_JOB)
    run_to_end(start_ingest(stream, run.warehouse, target, run.path("checkpoints/readings")))
    return run, target


def ingest_from_topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The readings job from a start time: typed rows loaded (failures to its error table)."""
    run, target = _readings_run(spark, folder, READINGS_START)
    return run.warehouse.read(target.output_table).select(*target.schema.names)


def ingest_partitioned_with_deadletter(spark: SparkSession, folder: str) -> DataFrame:
    """The readings job over the whole feed: rows per reading day, plus dead-letter rows."""
    run, target = _readings_run(spark, folder, FEED_START)
    per_day = run.warehouse.read(target.output_table).groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))
    rejects = resolve_deadletter_table(target.deadletter_table, target.output_table)
    dead = run.warehouse.read(rejects).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("date").alias("partition_date"), "rows"
    )
    return per_day.unionByName(dead)


def append_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Fitting account rows streamed into the existing accounts table: the table after."""
    run = new_run(spark, folder)
    stage_accounts(run)
    publish_feed(run, run.inputs.job(LIVE_JOB)["input_topic"])
    run_to_end(_live_ingest(run, with_deadletters=False))
    return run.warehouse.read(ACCOUNTS_TABLE)


def stream_outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per topic and outcome over the whole feed read as a stream."""
    run = new_run(spark, folder)
    feed_folder = run.path("topics/all")
    publish(run.inputs.messages, feed_folder)
    stream = subscription_stream(spark, feed_folder, None)
    out = run.path("totals")
    run_to_end(start_outcome_totals(stream, run.inputs.topic_checks(), out, run.path("checkpoints/totals")))
    return latest_totals(spark, out)


# -- batch sinks -------------------------------------------------------------------


def write_time_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The notes backfill loaded into day partitions of publish time: rows per day."""
    run = new_run(spark, folder)
    job = run.inputs.job(NOTES_JOB)
    target = target_of(run, NOTES_JOB)
    checked = checked_batch(run.inputs.topic_messages(job["input_topic"]), run.inputs.check(target.output_table))
    rows = main_rows(checked, keep_time=True)
    write_partitioned_rows(
        run.warehouse,
        target.output_table,
        rows,
        partition_type=target.partition_type,
        partition_col=target.partition_col,
        write_disposition=target.write_disposition,
        create_disposition=target.create_disposition,
        schema=target.schema.struct_type(),
    )
    return run.warehouse.read(target.output_table).groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))


def _routed_rows(run: Run) -> DataFrame:
    job = run.inputs.job(ROUTED_JOB)
    checked = checked_batch(run.inputs.topic_messages(job["input_topic"]), run.inputs.check(job["output_table_spec"]))
    return checked, main_rows(checked)


def write_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Fitting account rows sent to tables named from their own fields: rows per table."""
    run = new_run(spark, folder)
    job = run.inputs.job(ROUTED_JOB)
    _, rows = _routed_rows(run)
    schema = run.inputs.schema(job["output_table_spec"]).struct_type()
    return write_routed_rows(
        run.warehouse, rows, job["output_table_spec"], job["dataset_template"], job["table_template"], schema,
        run.path("routed"),
    )


def routed_table_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all tables of the routed accounts job, each with its dataset and table name.

    The default table holds ``account_rows`` before the run.  Fails if a table holds
    another number of new rows than were routed to it.
    """
    run = new_run(spark, folder)
    stage_accounts(run)
    job = run.inputs.job(ROUTED_JOB)
    _, rows = _routed_rows(run)
    default = parse_table_spec(job["output_table_spec"])
    schema = run.inputs.schema(job["output_table_spec"]).struct_type()
    routes = write_routed_rows(
        run.warehouse, rows, job["output_table_spec"], job["dataset_template"], job["table_template"], schema,
        run.path("routed"),
    ).collect()
    tables = {(default.dataset, default.table): 0} | {(r["dataset"], r["table_name"]): r["rows"] for r in routes}
    contents, added = [], []
    for dataset, table in tables:
        ref = TableRef(default.project, dataset, table)
        names = [F.lit(dataset).alias("dataset"), F.lit(table).alias("table_name")]
        contents.append(run.warehouse.read(ref).select(*names, "*"))
        added.append(run.warehouse.read(ref, besides=STAGED).select(*names))
    found = reduce(DataFrame.unionByName, added).groupBy("dataset", "table_name").count().collect()
    counted = {(r["dataset"], r["table_name"]): r["count"] for r in found}
    wrong = [f"{d}.{t}: {counted.get((d, t), 0)} of {n}" for (d, t), n in tables.items() if counted.get((d, t), 0) != n]
    if wrong:
        raise RuntimeError("tables differ from the rows routed to them: " + "; ".join(wrong))
    return reduce(DataFrame.unionByName, contents)


def ingest_routed_with_deadletter(spark: SparkSession, folder: str) -> DataFrame:
    """The routed accounts job with dead letters: rows per target table, error table included."""
    run = new_run(spark, folder)
    job = run.inputs.job(ROUTED_JOB)
    checked, rows = _routed_rows(run)
    checked = keep(checked)
    try:
        schema = run.inputs.schema(job["output_table_spec"]).struct_type()
        counts = write_routed_rows(
            run.warehouse, rows, job["output_table_spec"], job["dataset_template"], job["table_template"], schema,
            run.path("routed"),
        )
        errors_table = resolve_deadletter_table(job.get("output_deadletter_table"), job["output_table_spec"])
        append_deadletters(run.warehouse, errors_table, deadletter_rows(checked))
    finally:
        checked.unpersist()
    project = parse_table_spec(job["output_table_spec"]).project
    routed = counts.select(
        F.concat(F.lit(f"{project}:"), F.col("dataset"), F.lit("."), F.col("table_name")).alias("target"), "rows"
    )
    dead = run.warehouse.read(errors_table).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(errors_table).alias("target"), "rows"
    )
    return routed.unionByName(dead)


def load_with_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A table created from its declared schema and loaded with the dead-letter rows."""
    run = new_run(spark, folder)
    schema = run.inputs.schema(ACCOUNTS_ERRORS)
    required = tuple(f.name for f in schema.fields if f.required)
    write_table_rows(
        run.warehouse, ACCOUNTS_ERRORS, run.inputs.table("error_records"), WRITE_APPEND, CREATE_IF_NEEDED,
        schema.struct_type(), (), required,
    )
    return run.warehouse.read(ACCOUNTS_ERRORS)


def write_message_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Account-update parse failures appended to a newly created error table."""
    run = new_run(spark, folder)
    schema = run.inputs.schema(ACCOUNTS_ERRORS)
    topic = run.inputs.topic_named(ACCOUNTS_TOPIC_SUFFIX)
    failed = env.failures(env.messages_to_records(run.inputs.topic_messages(topic)))
    if not run.warehouse.exists(ACCOUNTS_ERRORS):
        run.warehouse.create(ACCOUNTS_ERRORS, schema.struct_type())
    append_deadletters(run.warehouse, ACCOUNTS_ERRORS, dl.message_deadletter_rows(failed))
    return run.warehouse.read(ACCOUNTS_ERRORS)


def write_string_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Refused account records appended to an error table that already holds rows."""
    run = new_run(spark, folder)
    schema = run.inputs.schema(ACCOUNTS_ERRORS)
    run.warehouse.create(ACCOUNTS_ERRORS, schema.struct_type())
    run.warehouse.insert(ACCOUNTS_ERRORS, run.inputs.table("error_records"))
    envelopes = feed.account_insert_envelopes(run.inputs)
    append_deadletters(run.warehouse, ACCOUNTS_ERRORS, dl.string_deadletter_rows(envelopes))
    return run.warehouse.read(ACCOUNTS_ERRORS)


def _publish_deadletters(run: Run) -> str:
    folder = run.topic(DEADLETTER_TOPIC)
    messages = dl.deadletter_messages(feed.account_insert_envelopes(run.inputs))
    publish_payloads(messages, folder, DEADLETTER_TOPIC)
    return folder


def publish_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Refused account records published as dead-letter messages, read back as a batch."""
    run = new_run(spark, folder)
    back = read_topic_batch(spark, _publish_deadletters(run))
    return back.select("payload", "attributes")


def publish_and_replay_deadletters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter messages published to a topic and read back with a subscription stream."""
    run = new_run(spark, folder)
    topic_dir = _publish_deadletters(run)
    out = run.path("replayed")
    stream = subscription_stream(spark, topic_dir, DEADLETTER_TOPIC)
    query = (
        stream.select(
            "payload",
            F.col("attributes")[dl.TIMESTAMP_ATTRIBUTE].alias("timestamp_attr"),
            F.col("attributes")[dl.ERROR_ATTRIBUTE].alias("error_attr"),
        )
        .writeStream.format("parquet")
        .option("checkpointLocation", run.path("checkpoints/deadletter-sub"))
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)
    return spark.read.parquet(out)


TARGET_STATES = ("missing", "empty", "has_rows")


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every write and create disposition against a missing, empty and full target."""
    run = new_run(spark, folder)
    rows = run.inputs.accounts
    schema = run.inputs.schema(ACCOUNTS_TABLE).struct_type()
    results = []
    case = 0
    for write in WRITE_DISPOSITIONS:
        for create in (CREATE_IF_NEEDED, CREATE_NEVER):
            for state in TARGET_STATES:
                case += 1
                spec = f"lumen-data-dev:ingest.accounts_case{case}"
                if state != "missing":
                    run.warehouse.create(spec, schema)
                if state == "has_rows":
                    run.warehouse.insert(spec, rows)
                try:
                    outcome = write_table_rows(run.warehouse, spec, rows, write, create, schema)
                except DispositionError:
                    outcome = "error"
                after = run.warehouse.read(spec).count() if run.warehouse.exists(spec) else None
                results.append((write, create, state, outcome, after))
    return spark.createDataFrame(
        results, "write_disposition string, create_disposition string, target_state string, outcome string, rows_after bigint"
    )


def deliver_deadletters(spark: SparkSession, folder: str) -> DataFrame:
    """Parse failures and refusals of every valid topic job appended to its dead-letter table."""
    run = new_run(spark, folder)
    valid = {
        r["job_name"]
        for r in validate_jobs(run.inputs.jobs).where(F.col("error").isNull() & F.col("source_kind").isin("topic", "subscription")).collect()
    }
    counts = []
    for name in sorted(valid):
        job = run.inputs.job(name)
        target = job["output_table_spec"]
        table = resolve_deadletter_table(job.get("output_deadletter_table"), target)
        if not run.warehouse.exists(table):
            run.warehouse.create(table, DEADLETTER_SCHEMA)
        checked = keep(checked_batch(run.inputs.topic_messages(job["input_topic"]), run.inputs.check(target)))
        try:
            for kind, rows in (("parse", parse_failure_rows(checked)), ("insert", refusal_rows(checked))):
                observed = rows.persist()
                n = observed.count()
                if n:
                    append_deadletters(run.warehouse, table, observed)
                    counts.append((name, kind, table, n))
                observed.unpersist()
        finally:
            checked.unpersist()
    return spark.createDataFrame(counts, "job_name string, kind string, deadletter_table string, rows bigint")

