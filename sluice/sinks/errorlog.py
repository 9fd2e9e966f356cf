"""Error-log files: one JSON line per failure, in a set number of text files.

The default of one file funnels the lines through a single task, so it suits
error logs, not bulk data; raise ``shards`` for large outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_error_log(lines: DataFrame, path: str, shards: int = 1, column: str = "json") -> None:
    """Append the ``column`` strings as lines of ``shards`` text files under ``path``."""
    lines.select(column).repartition(shards).write.mode("append").text(path)
