"""Remove redelivered copies.

Delivery is at least once, so a message can arrive more than once with the same
``(topic, message_id)``; dead-letter writes can also repeat a row.

Both operators aggregate with a map-side partial step: copies
collapse inside each input partition before the shuffle, so even a message (or
dead-letter row) repeated millions of times sends one row per partition over
the network, and the shuffle spreads on a hash of the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ("topic", "message_id")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, message_id)``; copies are identical, so any one is kept."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def dedupe_message_stream(messages: DataFrame, remember: str = "3 days") -> DataFrame:
    """Streaming de-duplication: a message id is forgotten the time ``remember`` after it arrived.

    Time counts from arrival, so no message is dropped for an old publish time, and
    the state stays bounded.  A copy that arrives later is delivered again.
    """
    arrived = messages.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
    return arrived.dropDuplicatesWithinWatermark(list(MESSAGE_KEY)).drop("_arrived")


def count_copies(rows: DataFrame, copies_column: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal, lists compared whole) with its copy count."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(copies_column))
