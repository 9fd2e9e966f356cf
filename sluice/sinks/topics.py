"""Publish records and dead letters to topics (folders of Parquet message files)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import utf8_bytes
from sluice.sources.messages import as_messages, publish


def publish_documents(documents: DataFrame, folder: str, topic: str, files: int | None = None) -> None:
    """Publish each ``document`` (JSON text) as one message with empty attributes."""
    payload = utf8_bytes(F.col("document"))
    messages = documents.select(
        F.uuid().alias("message_id"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        payload.alias("payload"),
    )
    publish(messages, folder, files)


def publish_payloads(messages: DataFrame, folder: str, topic: str, files: int | None = None) -> None:
    """Publish ``(payload, attributes)`` rows, such as dead-letter messages, to a topic."""
    out = messages.select(
        F.uuid().alias("message_id"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.col("attributes"),
        F.col("payload"),
    )
    publish(as_messages(out), folder, files)
