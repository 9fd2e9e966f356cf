"""Streaming ingest with dead letters, as Structured Streaming ``foreachBatch`` jobs.

Per micro-batch the messages are wrapped, parsed and checked once (the batch
is persisted), then:

1. rows that parse and fit go to the output table (append);
2. parse failures become message dead-letter rows (original payload and
   attributes), refusals become string dead-letter rows (re-serialized record,
   structured error), and both are appended to the one dead-letter table.

Progress lives in the query's checkpoint.  Each micro-batch is one load of its
tables, named for the query and the batch: a batch replayed after a crash, at
whatever point it stopped, replaces the rows it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import deadletter as dl
from sluice.operators import envelope as env
from sluice.operators.declared_schema import DeclaredSchema
from sluice.operators.schema_check import RecordCheck
from sluice.sinks.deadletters import append_deadletters
from sluice.sinks.tables import (
    CREATE_IF_NEEDED,
    WRITE_APPEND,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    TableMissing,
    TableNotEmpty,
    check_dispositions,
    resolve_deadletter_table,
    write_routed,
    write_time_partitioned,
)
from sluice.sources.messages import keep, spread
from sluice.sources.tables import Warehouse
from sluice.streaming.supervise import IngestMonitor

MAIN = "main"
DEADLETTER = "deadletter"


@dataclass
class IngestTarget:
    """Where one ingest job writes."""

    output_table: str
    schema: DeclaredSchema
    deadletter_table: str | None = None
    write_disposition: str = WRITE_APPEND
    create_disposition: str = CREATE_IF_NEEDED
    partition_type: str = "None"
    partition_col: str | None = None
    dataset_template: str | None = None
    table_template: str | None = None
    routed_root: str | None = None


def checked_batch(messages: DataFrame, check: RecordCheck) -> DataFrame:
    """Messages parsed and checked: ``row`` is the typed row of each fitting record, null for failures.

    Batches are kept until all their outputs are written, so the tasks get even shares of a bounded size.
    """
    parsed = env.messages_to_records(spread(messages))
    return for_outputs(check.check(parsed, "record", typed="row"))


def for_outputs(checked: DataFrame) -> DataFrame:
    """What the outputs of a checked batch are made of: the typed row of a fitting record, the original of a failure."""
    failed = F.col("row").isNull()
    originals = {c: F.when(failed, F.col(c)) for c in ("original_payload", "original_attributes", "record")}
    return checked.withColumns(originals).drop("payload")


def main_rows(checked: DataFrame, keep_time: bool = False) -> DataFrame:
    fits = checked.where(F.col("row").isNotNull())
    cols = ["row.*"] + (["event_time"] if keep_time else [])
    return fits.select(*cols)


def parse_failure_rows(checked: DataFrame) -> DataFrame:
    """The messages of a checked batch that did not parse, as rows of the dead-letter table."""
    return dl.message_deadletter_rows(checked.where(F.col("row").isNull() & F.col("record").isNull()))


def refusal_rows(checked: DataFrame) -> DataFrame:
    """The records of a checked batch that do not fit the table, as rows of the dead-letter table."""
    return dl.string_deadletter_rows(dl.wrap_insert_errors(checked.where(F.col("reason").isNotNull())))


def deadletter_rows(checked: DataFrame) -> DataFrame:
    """Both failure kinds of a checked batch, as rows of the dead-letter table."""
    parse_failures = parse_failure_rows(checked)
    insert_failures = refusal_rows(checked)
    return env.union_failures(parse_failures, insert_failures)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps across restarts, from its checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def write_main(warehouse: Warehouse, target: IngestTarget, rows: DataFrame, load: str | None = None) -> None:
    """Write typed rows to the job's table, or to the tables that its templates name."""
    required = tuple(f.name for f in target.schema.fields if f.required)
    if target.dataset_template and target.table_template:
        write_routed(
            warehouse,
            rows.drop("event_time"),
            target.output_table,
            target.dataset_template,
            target.table_template,
            target.schema.struct_type(),
            target.routed_root,
            load,
        )
        return
    write_time_partitioned(
        warehouse,
        target.output_table,
        rows,
        partition_type=target.partition_type,
        partition_col=target.partition_col,
        write_disposition=target.write_disposition,
        create_disposition=target.create_disposition,
        schema=target.schema.struct_type(),
        required=required,
        describe=False,
        load=load,
    )


def batch_writer(
    warehouse: Warehouse,
    target: IngestTarget,
    checkpoint: str | None,
    with_deadletters: bool = True,
    after_output: Callable[[int, str], None] | None = None,
    prechecked: bool = False,
    monitor: IngestMonitor | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of an ingest job.

    With ``prechecked`` the batches arrive already parsed and checked (the
    streaming plan does it, analyzed once when the query starts); otherwise
    each batch is parsed and checked here.  ``checkpoint`` is the query's; a
    single bounded batch has none.  ``after_output(batch_id, output)`` runs after
    each written output; drills use it to stop a job before the batch is complete.
    A ``monitor`` learns of each complete batch and of the error that stops one.
    """
    check = RecordCheck.for_schema(target.schema)
    deadletter_table = resolve_deadletter_table(target.deadletter_table, target.output_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}" if checkpoint else None
        checked = keep(batch if prechecked else checked_batch(batch, check))
        try:
            outputs = [(MAIN, lambda: write_main(warehouse, target, main_rows(checked, keep_time=True), load))]
            if with_deadletters:
                rejects = deadletter_rows(checked)
                outputs.append((DEADLETTER, lambda: append_deadletters(warehouse, deadletter_table, rejects, load)))
            for name, run in outputs:
                run()
                if after_output is not None:
                    after_output(batch_id, name)
            if monitor is not None:
                monitor.complete(batch_id, checked)
        except Exception as error:
            if monitor is not None:
                monitor.error = error
            raise
        finally:
            checked.unpersist()

    return write


def prepare_target(warehouse: Warehouse, target: IngestTarget) -> None:
    """Fail before reading when the output must exist and does not."""
    check_dispositions(target.write_disposition, target.create_disposition)
    if target.create_disposition != CREATE_IF_NEEDED and not warehouse.exists(target.output_table):
        raise TableMissing(f"table {target.output_table} does not exist")


def _fresh_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    jvm = spark.sparkContext._jvm
    offsets = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets")
    fs = offsets.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(offsets)


def apply_write_disposition_once(
    warehouse: Warehouse, target: IngestTarget, spark: SparkSession, checkpoint: str
) -> IngestTarget:
    """Apply WRITE_TRUNCATE / WRITE_EMPTY when a stream first starts; batches then append.

    On a fresh checkpoint an existing target is emptied (TRUNCATE) or must be
    empty (EMPTY); a restart from a stored checkpoint applies neither again.
    """
    if target.write_disposition == WRITE_APPEND or not warehouse.exists(target.output_table):
        return replace(target, write_disposition=WRITE_APPEND)
    if _fresh_checkpoint(spark, checkpoint):
        if target.write_disposition == WRITE_EMPTY and not warehouse.is_empty(target.output_table):
            raise TableNotEmpty(f"table {target.output_table} is not empty")
        if target.write_disposition == WRITE_TRUNCATE:
            columns = warehouse.read(target.output_table).schema
            warehouse.insert(target.output_table, spark.createDataFrame([], columns), overwrite=True)
    return replace(target, write_disposition=WRITE_APPEND)


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    target: IngestTarget,
    checkpoint: str,
    with_deadletters: bool = True,
    available_now: bool = True,
    processing_time: str | None = None,
    after_output: Callable[[int, str], None] | None = None,
    monitor: IngestMonitor | None = None,
) -> StreamingQuery:
    """Start an ingest job over a message stream; returns without waiting.

    ``checkpoint`` must be a persistent folder per job (per subscription);
    restarting with the same folder resumes after the last committed batch.
    """
    prepare_target(warehouse, target)
    target = apply_write_disposition_once(warehouse, target, messages.sparkSession, checkpoint)
    # Parse and check inside the streaming plan: built and analyzed once, run per batch.
    checked = checked_batch(messages, RecordCheck.for_schema(target.schema))
    writer = checked.writeStream.foreachBatch(
        batch_writer(warehouse, target, checkpoint, with_deadletters, after_output, True, monitor)
    ).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_batch(
    messages: DataFrame, warehouse: Warehouse, target: IngestTarget, with_deadletters: bool = True
) -> None:
    """The same ingest over a bounded message table, in one batch."""
    prepare_target(warehouse, target)
    batch_writer(warehouse, target, None, with_deadletters)(messages, 0)


__all__ = [
    "IngestTarget",
    "batch_writer",
    "checked_batch",
    "deadletter_rows",
    "for_outputs",
    "ingest_batch",
    "main_rows",
    "parse_failure_rows",
    "refusal_rows",
    "start_ingest",
]
