"""The live accounts job under supervision, with storage faults built in to show what it survives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.streams import ACCOUNTS_TABLE, LIVE_JOB, Run, new_run, publish_feed, stage_accounts, target_of
from sluice.sources.messages import subscription_stream
from sluice.sources.tables import TableRef, Warehouse
from sluice.streaming.ingest import start_ingest
from sluice.streaming.supervise import COMPLETED, IngestMonitor, SupervisedRun, supervise

NONE, TRANSIENT, PERMANENT = "none", "transient", "permanent"
# A retry repeats one micro-batch, so these are kept to a part of a large backlog.
BATCH_BYTES = 256 * 2**20


class FaultyWarehouse(Warehouse):
    """A warehouse whose storage breaks off the next write to one table, after a part of its rows."""

    breaks: str | None = None

    def insert(self, spec: str | TableRef, rows: DataFrame, overwrite: bool = False, load: str | None = None) -> None:
        if spec != self.breaks:
            super().insert(spec, rows, overwrite, load)
            return
        self.breaks = None
        super().insert(spec, rows.where(F.rand() < 0.5), overwrite, load)
        raise ConnectionError(f"storage of {spec} went away during a write")


def run_with_fault(run: Run, fault: str, batch_bytes: int = BATCH_BYTES) -> tuple[SupervisedRun, IngestMonitor]:
    """Run the live job over the feed with one built fault: how it ended, and its counters."""
    topic = run.inputs.job(LIVE_JOB)["input_topic"]
    run.warehouse = warehouse = FaultyWarehouse(run.spark, run.warehouse.root, run.warehouse.prefix)
    if fault == PERMANENT:
        # No value of the declared id can become a list.
        columns = run.inputs.schema(ACCOUNTS_TABLE).struct_type().fields[1:]
        warehouse.create(ACCOUNTS_TABLE, T.StructType([T.StructField("id", T.ArrayType(T.LongType())), *columns]))
    else:
        stage_accounts(run)
    warehouse.breaks = ACCOUNTS_TABLE if fault == TRANSIENT else None
    messages = subscription_stream(run.spark, publish_feed(run, topic), topic, bytes_per_trigger=batch_bytes)
    monitor = IngestMonitor()
    start = lambda: start_ingest(messages, warehouse, target_of(run, LIVE_JOB), run.path("checkpoints/live"), monitor=monitor)
    return supervise(start, monitor), monitor


def supervised_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The live job without a fault, with one that passes and with one that stays: how each run ended."""
    rows = []
    for fault in (NONE, TRANSIENT, PERMANENT):
        ended, counts = run_with_fault(new_run(spark, folder), fault)
        complete = ended.status == COMPLETED
        rows.append(
            (fault, ended.status, ended.retries > 0, counts.read if complete else None, counts.loaded, counts.failed if complete else None)
        )
    return spark.createDataFrame(
        rows, "fault string, status string, retried boolean, messages_read long, rows_loaded long, rows_deadlettered long"
    )
