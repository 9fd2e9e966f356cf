"""Message topics stored as folders of Parquet message files.

A topic is a folder; publishing appends Parquet files to it.  A subscription is
a streaming reader of that folder with its own persistent checkpoint, so a
restart resumes after the last committed batch and every file is delivered
once to it.  Reading a topic directly starts from a fresh checkpoint and keeps
only messages published at or after the reader's start time.

On a cluster with a message broker the same operators take a Kafka stream
instead: ``value`` is the payload, ``headers`` the attributes, ``timestamp`` the
publish time (see ``from_kafka``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("payload", T.BinaryType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# Files a streaming reader takes per micro-batch unless told otherwise.
DEFAULT_FILES_PER_TRIGGER = 1000

# Session setting: whether adaptive execution may choose the parts that a persisted result is kept in.
SIZED_PARTS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def topic_folder(root: str, topic: str) -> str:
    """Folder of a topic named ``projects/<project>/topics/<name>`` under ``root``."""
    return f"{root.rstrip('/')}/{topic.strip('/')}"


def as_messages(df: DataFrame) -> DataFrame:
    """Select the message columns in order, adding missing ones as nulls."""
    cols = []
    for field in MESSAGE_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def publish(messages: DataFrame, folder: str, files: int | None = None) -> None:
    """Append messages to a topic folder as Parquet files.

    ``files`` spreads the messages evenly over that many files (round-robin, so
    a message with very many copies cannot crowd one file); by default the
    messages keep their own partitioning.
    """
    out = as_messages(messages)
    if files is not None:
        out = out.repartition(files)
    out.write.mode("append").parquet(folder)


def read_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All messages in a topic folder, as a bounded DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def spread(messages: DataFrame) -> DataFrame:
    """The same messages, dealt evenly over tasks of a bounded size.

    Adaptive execution chooses the number of tasks by the size of the messages, so it does not depend on how
    many files or row groups they come in, and a task's share does not grow with the feed.  To keep messages
    dealt like this, use ``keep``: ``persist`` alone fixes the number of tasks beforehand.
    """
    return messages.hint("rebalance")


def keep(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` in parts whose number follows their size, as ``spread`` deals them.

    Unless told otherwise Spark keeps a result in ``spark.sql.shuffle.partitions`` parts, however large they get.
    The setting is put back at once, so other results are kept as before.
    """
    conf = rows.sparkSession.conf
    before = conf.get(SIZED_PARTS, None)
    conf.set(SIZED_PARTS, "true")
    try:
        return rows.persist()
    finally:
        if before is None:
            conf.unset(SIZED_PARTS)
        else:
            conf.set(SIZED_PARTS, before)


def stream_topic(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded message stream over a topic folder, in file arrival order.

    ``bytes_per_trigger``, if given, limits a micro-batch by the size of its files instead of their number; it
    takes one file at least.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(MESSAGE_SCHEMA).option(*limit).parquet(folder)


def subscription_stream(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Every message a subscription on ``topic`` receives, copies included.

    Progress lives in the checkpoint of the query that consumes this stream;
    give each subscription its own persistent checkpoint folder.  Nothing is
    dropped for lateness.
    """
    stream = stream_topic(spark, folder, files_per_trigger, bytes_per_trigger)
    if topic is not None:
        stream = stream.where(F.col("topic") == F.lit(topic))
    return stream


def topic_stream(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    start: dt.datetime | str | None = None,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Messages of ``topic`` published at or after ``start`` (default: now).

    Use with a fresh checkpoint: a topic reader has no stored position.
    """
    stream = subscription_stream(spark, folder, topic, files_per_trigger)
    start_ts = _start_literal(start)
    return stream.where(F.col("publish_time") >= start_ts)


def _start_literal(start: dt.datetime | str | None) -> Column:
    # The reader's start is fixed when it is created; current_timestamp() would
    # move with every micro-batch.
    if start is None:
        start = dt.datetime.now(dt.timezone.utc)
    if isinstance(start, str):
        return F.lit(start).cast("timestamp")
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    return F.lit(start)


def from_kafka(kafka: DataFrame) -> DataFrame:
    """Map a Kafka source's rows to message columns (key -> ordering key)."""
    return kafka.select(
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("topic"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.map_from_entries(
            F.transform(F.col("headers"), lambda h: F.struct(h["key"], h["value"].cast("string")))
        ).alias("attributes"),
        F.col("value").alias("payload"),
    )
