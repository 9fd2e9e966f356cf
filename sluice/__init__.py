"""sluice: load JSON message streams into typed tables without losing bad records.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so the same code serves a batch read of a message table and a
Structured Streaming query over a topic directory.  Parsing and schema checking
stay inside the JVM (VARIANT parsing, higher-order functions, ``try_*`` casts);
nothing in the hot path runs Python per row.

Package layout:

* ``sluice.functions`` - column-level helpers (UTF-8 repair, JSON parsing, time text).
* ``sluice.operators`` - envelopes, parsing, schema checking, typed rows,
  dead-letter shaping, error logs, row serialization.
* ``sluice.sources`` - message topics, warehouse tables and SQL sources, job configuration.
* ``sluice.sinks`` - table writes under write/create dispositions, routed and
  time-partitioned writes, dead-letter tables, topics and error-log files.
* ``sluice.streaming`` - Structured Streaming ingest jobs with dead letters.
* ``sluice.plans`` - end-to-end jobs wired from job configuration rows.
"""

from sluice.session import configure_session

__all__ = ["configure_session"]
