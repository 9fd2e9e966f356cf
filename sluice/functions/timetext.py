"""Time helpers for dead-letter rows and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dead-letter time text: UTC, microsecond digits, from a millisecond clock.
DEADLETTER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_millis(ts: Column) -> Column:
    """A timestamp cut to whole milliseconds (dead letters keep millisecond time)."""
    return F.date_trunc("millisecond", ts)


def deadletter_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of the millisecond time, so it ends in ``000``."""
    return F.date_format(to_millis(ts), DEADLETTER_TIME_FORMAT)
