"""How the messages of a batch are dealt over tasks, and what is kept of them until all outputs are written."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.declared_schema import DeclaredField, DeclaredSchema
from sluice.operators.schema_check import RecordCheck
from sluice.session import new_run_dir
from sluice.sources.messages import as_messages, publish, subscription_stream
from sluice.sources.tables import Warehouse
from sluice.streaming.ingest import IngestTarget, checked_batch, deadletter_rows, ingest_batch, main_rows, start_ingest
from sluice.streaming.upsert import UPDATE_ID, UPDATED, CurrentTable


def made_up_messages(spark, rows):
    """Messages made up for the test, all in one partition: every tenth is no JSON, every tenth lacks its number."""
    note = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(16)])
    record = F.to_json(F.struct(F.when(F.col("id") % 10 != 1, F.col("id")).alias("id"), note.alias("note")))
    payload = F.when(F.col("id") % 10 == 0, note).otherwise(record)
    return as_messages(
        spark.range(0, rows, 1, 1).select(
            F.col("id").cast("string").alias("message_id"), F.current_timestamp().alias("publish_time"), payload.cast("binary").alias("payload")
        )
    )


NOTES = DeclaredSchema(
    "made:up.notes", (DeclaredField("id", "INTEGER", "REQUIRED"), DeclaredField("note", "STRING", "NULLABLE"))
)


def notes_check():
    return RecordCheck.for_schema(NOTES)


def test_a_batch_in_one_part_is_dealt_over_tasks_and_keeps_only_what_its_outputs_need(spark):
    checked = checked_batch(made_up_messages(spark, 4000), notes_check()).persist()
    try:
        sizes = checked.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) >= 4 and max(r["count"] for r in sizes) <= 1100
        fits = F.col("row").isNotNull()
        kept = F.coalesce(F.col("original_payload").isNotNull() | F.col("record").isNotNull(), F.lit(False))
        assert checked.where(fits & kept).count() == 0 and checked.where(~fits & ~kept).count() == 0
        assert main_rows(checked).count() == 3200 and deadletter_rows(checked).count() == 800
    finally:
        checked.unpersist()


def test_micro_batches_can_be_limited_by_size(spark):
    root = new_run_dir(spark, "sized")
    publish(made_up_messages(spark, 40), f"{root}/topic", files=3)
    seen = []
    stream = subscription_stream(spark, f"{root}/topic", bytes_per_trigger=1)
    writer = stream.writeStream.foreachBatch(lambda batch, number: seen.append(batch.count()))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 3 and sum(seen) == 40


@pytest.fixture
def few_large_parts(spark):
    """A session whose shuffles have two parts, far larger than the size that is asked for."""
    wanted = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("streamed", [False, True])
def test_the_share_of_a_task_follows_the_size_of_messages_not_the_number_of_shuffle_parts(spark, few_large_parts, streamed):
    root = new_run_dir(spark, "shares")
    publish(made_up_messages(spark, 4000), f"{root}/topic", files=8)
    warehouse = Warehouse(spark, f"{root}/warehouse", prefix=f"shares_{streamed}_".lower())
    target = IngestTarget("made:up.notes", NOTES)
    if streamed:
        start_ingest(subscription_stream(spark, f"{root}/topic"), warehouse, target, f"{root}/checkpoint").awaitTermination()
    else:
        ingest_batch(spark.read.parquet(f"{root}/topic"), warehouse, target)
    # Every task writes a file of its own.
    written = warehouse.read("made:up.notes").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 3200 and max(r["count"] for r in written) <= 800


def test_new_rows_of_a_large_part_are_dealt_over_tasks(spark, few_large_parts):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    warehouse = Warehouse(spark, f"{new_run_dir(spark, 'parts')}/warehouse", prefix="parts_")
    table = CurrentTable(warehouse, "made:up.notes", NOTES.struct_type(), "id", parts=1)
    notes = main_rows(checked_batch(made_up_messages(spark, 4000), notes_check()), keep_time=True)
    table.create(notes.limit(0))
    table.merge(notes.withColumnRenamed("event_time", UPDATED).withColumn(UPDATE_ID, F.col("id").cast("string")))
    # Every task writes a file of its own.
    written = warehouse.read("made:up.notes").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 3200 and max(r["count"] for r in written) <= 1000
