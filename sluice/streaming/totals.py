"""Running totals of ingest outcomes over a message stream.

A streaming aggregation keyed by topic and outcome: Spark keeps the counts in
its state store inside the checkpoint, so totals survive restarts and a
replayed micro-batch is counted once.  Partial counts are combined per
partition before the shuffle, so a topic holding most messages adds one row
per partition, not one per message.  Each trigger writes the (small) totals
table for that batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import envelope as env
from sluice.operators.schema_check import RecordCheck

TOTALS_SCHEMA = "topic string, outcome string, messages long"


def outcome_counts(messages: DataFrame, checks: Mapping[str, RecordCheck]) -> DataFrame:
    """Messages per topic and outcome (parse_error, refusal reason, or inserted)."""
    checked = env.check_records(env.messages_to_records(messages), checks)
    return (
        checked.select("topic", env.outcome(checked).alias("outcome"))
        .groupBy("topic", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def start_outcome_totals(
    messages: DataFrame,
    checks: Mapping[str, RecordCheck],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running totals under ``output``; returns without waiting.

    Each micro-batch writes the complete totals into a new folder under
    ``output``.  A write that a crash cuts short leaves a folder without Spark's
    success marker, which ``latest_totals`` passes over; the replayed batch writes
    another.  Nothing is ever overwritten or removed.
    """

    def write(totals: DataFrame, batch_id: int) -> None:
        totals.write.parquet(f"{output.rstrip('/')}/batch_id={batch_id}/{uuid.uuid4().hex}")

    writer = (
        outcome_counts(messages, checks)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals of the newest micro-batch that was written completely under ``output``."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output.rstrip('/')}/batch_id=*/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    complete = [status.getPath().getParent() for status in found]
    if not complete:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    newest = max(complete, key=lambda folder: int(folder.getParent().getName().removeprefix("batch_id=")))
    return spark.read.schema(TOTALS_SCHEMA).parquet(newest.toString())
