"""Tables copied through a topic keep every value."""

import math
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from sluice.plans import copies, streams
from sluice.sinks.tables import WRITE_EMPTY, TableNotEmpty
from sluice.streaming.ingest import IngestTarget

TIME = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?")


def expected(row):
    """The copy of a row, or None if it must be refused."""
    lost = row.score is not None and not math.isfinite(row.score)
    if lost or None in (row.tags or []) or (row.cutoff is not None and not TIME.fullmatch(row.cutoff)):
        return None
    return Row(**{**row.asDict(), "tags": row.tags or []})


def by_id(rows):
    return {r.id: r for r in rows}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_all_values_survive(spark, small_tables, tables):
    folder = small_tables.replace("sf0.001", tables)
    rows = spark.read.parquet(f"{folder}/account_rows.parquet").collect()
    want = {r.id: copy for r in rows if (copy := expected(r))}
    assert 0 < len(want) < len(rows)
    assert by_id(copies.copy_table_through_topic(spark, folder).collect()) == want


def test_refused_rows_are_counted_and_full_tables_kept(spark, small_tables):
    run = streams.new_run(spark, small_tables)
    rows = run.inputs.accounts
    target = IngestTarget("p:ingest.copy", run.inputs.schema(streams.ACCOUNTS_TABLE), write_disposition=WRITE_EMPTY)
    counts = copies.copy_through_topic(run, rows, "projects/p/topics/copy", target)
    assert counts["refused"] == sum(expected(r) is None for r in rows.collect())
    again = streams.new_run(spark, small_tables)
    again.warehouse = run.warehouse
    with pytest.raises((TableNotEmpty, StreamingQueryException)):
        copies.copy_through_topic(again, rows, "projects/p/topics/copy", target)
