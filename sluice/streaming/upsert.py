"""Tables with one current row per key, kept up to date from a message stream.

The newest update of a key replaces its row, whole; an older one that arrives later changes nothing.  To tell
which is newer, every row keeps the publish time and message id of the update it came from, so the answer
needs no memory besides the table and is the same after a restart.

A table is split into parts by a hash of the key.  Each micro-batch is first reduced to one update per key;
then only the parts that these keys fall into are read, merged and written to a new folder, and each part is
switched to its new files in one catalog step.  Merging the same updates again gives the same rows, so a
batch that stopped anywhere can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.schema_check import RecordCheck
from sluice.sinks.deadletters import append_deadletters
from sluice.sinks.tables import resolve_deadletter_table
from sluice.sources.tables import TableRef, Warehouse
from sluice.streaming.ingest import DEADLETTER, MAIN, IngestTarget, checked_batch, deadletter_rows, query_id

PART = "_part"
# Publish time and message id of the update that a row came from; null for rows stored without one.
UPDATED, UPDATE_ID = "_updated", "_update_id"
VERSION_FIELDS = [T.StructField(UPDATED, T.TimestampType()), T.StructField(UPDATE_ID, T.StringType())]
# The one load that holds a table's current rows.
CURRENT = "current"
# Choose the number of parts so that one holds up to about a gigabyte; it is fixed when a table is created.
DEFAULT_PARTS = 16


class CurrentTable:
    """One current row per ``key`` in the warehouse table ``spec``."""

    def __init__(self, warehouse: Warehouse, spec: str | TableRef, schema: T.StructType, key: str, parts: int = DEFAULT_PARTS):
        self.warehouse, self.spec, self.schema, self.key, self.parts = warehouse, spec, schema, key, parts

    def create(self, rows: DataFrame) -> None:
        """Create the table with ``rows``, of which each key has one at most."""
        fields = [*self.schema.fields, *VERSION_FIELDS, T.StructField(PART, T.IntegerType())]
        self.warehouse.create(self.spec, T.StructType(fields), (PART,))
        self.warehouse.insert(self.spec, rows.withColumn(PART, self._part()), load=CURRENT)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def read(self) -> DataFrame:
        """The current rows."""
        return self.warehouse.read(self.spec).select(*self.schema.names)

    def updated_rows(self) -> DataFrame:
        """The current rows that came from an update, not those stored when the table was created."""
        return self.warehouse.read(self.spec).where(F.col(UPDATED).isNotNull()).select(*self.schema.names)

    def merge(self, updates: DataFrame) -> None:
        """Let each update (a row with its ``UPDATED`` and ``UPDATE_ID``) replace its key's row, unless that is newer.

        Keys must not be null.  Of several updates of a key the latest counts, of equally late ones that with
        the last id in code-point order.
        """
        version = F.struct(UPDATED, UPDATE_ID)
        row = F.struct(*self.schema.names, UPDATED, UPDATE_ID)
        newest = updates.groupBy(self.key).agg(F.max_by(row, version).alias("_new")).withColumn(PART, self._part()).persist()
        try:
            touched = [r[PART] for r in newest.select(PART).distinct().collect()]  # numbers of parts, never rows
            if not touched:
                return
            stored = self.warehouse.read(self.spec).where(F.col(PART).isin(touched))
            beats = F.col("_new").isNotNull() & (
                F.col(UPDATED).isNull() | (F.struct(f"_new.{UPDATED}", f"_new.{UPDATE_ID}") > version)
            )
            old = F.struct(*self.schema.names, UPDATED, UPDATE_ID)
            kept = stored.join(newest.drop(PART), self.key, "left").select(F.when(beats, F.col("_new")).otherwise(old).alias("_row"), PART)
            added = newest.join(stored.select(self.key), self.key, "left_anti").select(F.col("_new").alias("_row"), PART)
            # Gathered by part, so that each gets files by its size; a large part is dealt over several tasks.
            merged = kept.unionByName(added.hint("rebalance", PART)).select("_row.*", PART)
            self.warehouse.replace_parts(self.spec, merged, CURRENT)
        finally:
            newest.unpersist()


def versioned_rows(checked: DataFrame) -> DataFrame:
    """The typed rows of fitting records with the version columns of their messages."""
    fits = checked.where(F.col("row").isNotNull())
    return fits.select("row.*", F.col("event_time").alias(UPDATED), F.col("message_id").alias(UPDATE_ID))


def start_updates(
    messages: DataFrame,
    write_rows: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    target: IngestTarget,
    checkpoint: str,
    after_output: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Give the fitting rows of all messages present to ``write_rows``, append failures to the dead-letter table.

    Returns without waiting.  ``write_rows(rows, load)`` gets each micro-batch's versioned rows and the name of its
    load, the same when a batch is repeated.  Restarting with the same ``checkpoint`` resumes after the last
    complete batch.  ``after_output(batch_id, output)`` runs after each written output.
    """
    deadletter_table = resolve_deadletter_table(target.deadletter_table, target.output_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}"
        checked = batch.persist()
        try:
            outputs = [
                (MAIN, lambda: write_rows(versioned_rows(checked), load)),
                (DEADLETTER, lambda: append_deadletters(warehouse, deadletter_table, deadletter_rows(checked), load)),
            ]
            for name, run in outputs:
                run()
                if after_output is not None:
                    after_output(batch_id, name)
        finally:
            checked.unpersist()

    checked = checked_batch(messages, RecordCheck.for_schema(target.schema))
    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def start_upserts(
    messages: DataFrame,
    table: CurrentTable,
    target: IngestTarget,
    checkpoint: str,
    after_output: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Merge all messages present into ``table``; otherwise as ``start_updates``."""
    merge = lambda rows, load: table.merge(rows)
    return start_updates(messages, merge, table.warehouse, target, checkpoint, after_output)
