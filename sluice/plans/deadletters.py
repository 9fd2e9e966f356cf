"""Jobs over an existing dead-letter table: summarize, de-duplicate, replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.jsontext import PARSE_ERROR_PREFIX, STRING, json_kind, variant_text, with_exact_object
from sluice.functions.text import utf8_text
from sluice.operators import envelope as env
from sluice.operators.dedupe import count_copies
from sluice.plans.inputs import Inputs
from sluice.session import new_run_dir
from sluice.operators.deadletter import DEADLETTER_SCHEMA
from sluice.sources.tables import Warehouse, stream_table
from sluice.streaming.ingest import query_id

ACCOUNTS_TABLE = "lumen-data-dev:ingest.accounts"

# Distinct dead-letter rows with their copy counts, as plain SQL.
DEADLETTER_COPIES_SQL = """
SELECT timestamp, payloadString, payloadBytes, attributes, errorMessage, stacktrace, count(*) AS copies
FROM error_records
GROUP BY timestamp, payloadString, payloadBytes, attributes, errorMessage, stacktrace
"""


# The dead-letter summary as plain SQL (dates in UTC).
DEADLETTER_SUMMARY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, kind, reason, count(*) AS rows,
       count(DISTINCT payloadBytes) AS distinct_payloads
FROM (
  SELECT timestamp, payloadBytes,
    CASE WHEN starts_with(errorMessage, 'Failed to serialize json to table row: ') THEN 'parse'
         WHEN json_valid(errorMessage) AND json_type(errorMessage) = 'OBJECT'
              AND json_type(errorMessage, '$.reason') = 'VARCHAR' THEN 'insert'
         ELSE 'other' END AS kind,
    CASE WHEN NOT starts_with(coalesce(errorMessage, ''), 'Failed to serialize json to table row: ')
              AND json_valid(errorMessage) AND json_type(errorMessage) = 'OBJECT'
              AND json_type(errorMessage, '$.reason') = 'VARCHAR'
         THEN errorMessage ->> '$.reason' END AS reason
  FROM error_records
) kinds
GROUP BY CAST(timestamp AS DATE), kind, reason
"""


def _records(inputs: Inputs) -> DataFrame:
    return inputs.table("error_records")


def failure_kind(error_records: DataFrame) -> DataFrame:
    """Add ``kind`` (parse, insert, other) and, for inserts, the refusal ``reason``."""
    err = F.col("errorMessage")
    parsed = with_exact_object(error_records, err, "__error")
    with_reason = parsed.withColumn("__reason", F.try_variant_get(F.col("__error"), "$.reason", "variant"))
    reason_value = F.col("__reason")
    is_insert = json_kind(reason_value) == F.lit(STRING)
    kind = (
        F.when(err.startswith(PARSE_ERROR_PREFIX), F.lit("parse"))
        .when(is_insert, F.lit("insert"))
        .otherwise(F.lit("other"))
    )
    with_kind = with_reason.withColumn("kind", kind)
    return with_kind.withColumn(
        "reason", F.when(F.col("kind") == F.lit("insert"), variant_text(reason_value))
    ).drop("__error", "__reason")


def deadletter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows per UTC day, failure kind and reason, with distinct payloads."""
    kinds = failure_kind(_records(Inputs(spark, folder)))
    return (
        kinds.select(F.to_date("timestamp").alias("day"), "kind", "reason", "payloadBytes")
        .groupBy("day", "kind", "reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("payloadBytes").alias("distinct_payloads"),
        )
    )


def dedupe_deadletter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct dead-letter row once, with how many times it was written."""
    return count_copies(_records(Inputs(spark, folder)))


def replay_outcomes(inputs: Inputs, records: DataFrame) -> DataFrame:
    """Parse and check dead-lettered payloads again: ``timestamp, outcome, row`` per row.

    ``outcome`` is ``parse_error`` (null payloads included), the refusal
    reason, or ``replayed`` for records that now fit; ``row`` is the typed
    accounts row of a replayed record.
    """
    check = inputs.check(ACCOUNTS_TABLE)
    envelopes = records.select(
        F.col("timestamp").alias("event_time"),
        F.col("payloadBytes").alias("original_payload"),
        F.lit(None).cast("map<string,string>").alias("original_attributes"),
        utf8_text(F.col("payloadBytes")).alias("payload"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("string").alias("stacktrace"),
    )
    checked = check.check(env.parse_failsafe(envelopes), "record", typed="row")
    outcome = (
        F.when(F.col("record").isNull(), F.lit("parse_error"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .otherwise(F.lit("replayed"))
    )
    return checked.select(F.col("event_time").alias("timestamp"), outcome.alias("outcome"), F.col("row"))


def replay_deadletters(inputs: Inputs, records: DataFrame, warehouse: Warehouse, scratch: str) -> DataFrame:
    """Replay dead letters: append records that now fit, report every row's outcome.

    The outcomes are computed once and written under ``scratch`` (a shared
    folder); the append and the report both read that written table, so the
    parse and check never run twice and the lineage stays short.  The
    dead-letter rows themselves are left in place.
    """
    replay_outcomes(inputs, records).write.parquet(scratch)
    written = inputs.spark.read.parquet(scratch)
    warehouse.insert(ACCOUNTS_TABLE, written.where(F.col("outcome") == F.lit("replayed")).select("row.*"))
    return written.select("timestamp", "outcome", F.col("row.id").alias("id"))


def accounts_copy(inputs: Inputs) -> Warehouse:
    """A warehouse whose accounts table starts as a copy of ``account_rows``."""
    spark = inputs.spark
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:8]}_")
    schema = inputs.schema(ACCOUNTS_TABLE).struct_type()
    wh.create(ACCOUNTS_TABLE, schema)
    wh.insert(ACCOUNTS_TABLE, inputs.accounts)
    return wh


def deadletter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead-letter table: load records that now fit, report every row's outcome."""
    inputs = Inputs(spark, folder)
    wh = accounts_copy(inputs)
    return replay_deadletters(inputs, _records(inputs), wh, f"{new_run_dir(spark, 'replay')}/outcomes")


def start_replay(inputs: Inputs, records: DataFrame, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Append the dead letters of the stream ``records`` that fit the accounts table now; returns without waiting.

    The error table is only read: what is still refused stays where it is, and is not written again.  With the
    same ``checkpoint`` a later run takes up the rows added since; a batch that is repeated replaces its own rows.
    """
    if not warehouse.exists(ACCOUNTS_TABLE):
        warehouse.create(ACCOUNTS_TABLE, inputs.schema(ACCOUNTS_TABLE).struct_type())

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.insert(ACCOUNTS_TABLE, batch, load=f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}")

    fitting = replay_outcomes(inputs, records).where(F.col("outcome") == "replayed").select("row.*")
    return fitting.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def deadletter_replay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead-letter table as a stream: the rows that this adds to the accounts table."""
    inputs = Inputs(spark, folder)
    root = new_run_dir(spark, "replay")
    warehouse = Warehouse(spark, f"{root}/warehouse", prefix=f"w{uuid.uuid4().hex[:8]}_")
    records = stream_table(spark, f"{inputs.folder}/error_records.parquet", DEADLETTER_SCHEMA)
    start_replay(inputs, records, warehouse, f"{root}/checkpoint").awaitTermination()
    return warehouse.read(ACCOUNTS_TABLE)
