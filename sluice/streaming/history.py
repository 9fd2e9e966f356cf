"""Tables that keep every version of a row with the time span in which it was valid.

Versions are only ever appended, one load for each micro-batch.  When a version ended follows from the next one
of its key, so it is worked out when the table is read: an update that arrives late takes its place between
older and newer versions without any stored row being changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import TableRef, Warehouse
from sluice.streaming.upsert import UPDATE_ID, UPDATED, VERSION_FIELDS

# The load that holds the rows stored before any update.
INITIAL = "initial"
# Versions of a key are put in order span by span, so that a key with very many never has to fit one task.
SPAN = "hour"
BEFORE_ALL = "0001-01-01 00:00:00"


class HistoryTable:
    """All versions of the rows of ``schema`` by their ``key``, in the warehouse table ``spec``."""

    def __init__(self, warehouse: Warehouse, spec: str | TableRef, schema: T.StructType, key: str):
        self.warehouse, self.spec, self.schema, self.key = warehouse, spec, schema, key

    def create(self, rows: DataFrame) -> None:
        """Create the table with ``rows``, the oldest version of each key; their start is not known."""
        self.warehouse.create(self.spec, T.StructType([*self.schema.fields, *VERSION_FIELDS]))
        self.warehouse.insert(self.spec, rows, load=INITIAL)

    def append(self, updates: DataFrame, load: str) -> None:
        """Add updates, each with its ``UPDATED`` and ``UPDATE_ID``; repeating a load replaces it."""
        self.warehouse.insert(self.spec, updates, load=load)

    def read(self) -> DataFrame:
        """Every version with ``message_id``, ``valid_from`` and ``valid_to``; copies of an update count once.

        The order of a key's versions is that of publish time, then of message ids by code point.  The last
        version has no ``valid_to``, the stored one no ``valid_from``.
        """
        versions = self.warehouse.read(self.spec).dropDuplicates([self.key, UPDATE_ID])
        return with_valid_to(versions, self.key).select(
            *self.schema.names,
            F.col(UPDATE_ID).alias("message_id"),
            F.col(UPDATED).alias("valid_from"),
            "valid_to",
        )


def with_valid_to(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``, when the next version of the same key began.

    Inside a span of time the next version is the next row.  The last version of a span ends where the key's next
    span with versions begins, for which only one row a span is put in order.
    """
    span = F.coalesce(F.date_trunc(SPAN, UPDATED), F.lit(BEFORE_ALL).cast("timestamp"))
    spanned = versions.withColumn("_span", span)
    starts = spanned.groupBy(key, "_span").agg(F.min(UPDATED).alias("_start"))
    later = starts.withColumn("_later", F.lead("_start").over(Window.partitionBy(key).orderBy("_span"))).drop("_start")
    following = F.lead(UPDATED).over(Window.partitionBy(key, "_span").orderBy(UPDATED, UPDATE_ID))
    inside = spanned.withColumn("_following", following)
    return inside.join(later, [key, "_span"]).withColumn("valid_to", F.coalesce("_following", "_later"))
