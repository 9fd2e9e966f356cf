"""One current row per account: the newest update wins, whatever the order, batches and restarts."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice.plans import feed, streams
from sluice.sources.messages import MESSAGE_SCHEMA, publish

TOPIC = "projects/lumen-data-dev/topics/account-updates"


@pytest.fixture
def run(spark, small_tables):
    return streams.new_run(spark, small_tables)


def send(run, *updates):
    """Publish made-up updates (message id, minute, fields) as one file."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, TOPIC, start + dt.timedelta(minutes=m), None, None, json.dumps(f).encode()) for i, m, f in updates]
    publish(run.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), run.topic(TOPIC))


def names(table, ids):
    return {r.id: r.name for r in table.read().where(F.col("id").isin(ids)).collect()}


def finish(query):
    query.awaitTermination()


def test_older_updates_never_win(run):
    table = streams.current_accounts(run)
    stored = {r.id: r.name for r in run.inputs.accounts.limit(2).collect()}
    kept, changed = stored
    ids = [kept, changed, -5]
    send(run, ("7", 10, {"id": changed, "name": "second"}), ("9", 5, {"id": changed, "name": "first"}), ("8", 10, {"id": -5, "name": "new"}))
    finish(streams.upsert_accounts(run, table))
    assert names(table, ids) == {kept: stored[kept], changed: "second", -5: "new"}
    # A restart that meets older updates, a copy, a tie with an earlier id and one that does not parse.
    send(run, ("1", 9, {"id": changed, "name": "late"}), ("7", 10, {"id": changed, "name": "second"}), ("10", 10, {"id": -5, "name": "tie"}))
    send(run, ("2", 99, {"id": "no number", "name": "refused"}))
    finish(streams.upsert_accounts(run, table))
    assert names(table, ids) == {kept: stored[kept], changed: "second", -5: "new"}
    send(run, ("81", 10, {"id": -5}))
    finish(streams.upsert_accounts(run, table))
    row = table.read().where("id = -5").first()
    assert (row.name, row.tags) == (None, [])
    assert table.read().count() == run.inputs.accounts.count() + 1


def test_only_touched_parts_are_written(run):
    table = streams.current_accounts(run)
    files = lambda: {r[0] for r in run.warehouse.read(table.spec).select(F.input_file_name()).distinct().collect()}
    before = files()
    send(run, ("1", 1, {"id": -5, "name": "new"}))
    finish(streams.upsert_accounts(run, table))
    assert len(files() - before) >= 1 and len({f.rsplit("/", 1)[0] for f in before - files()}) <= 1


def test_a_stopped_batch_is_repeated(run):
    table = streams.current_accounts(run)
    send(run, ("1", 1, {"id": -5, "name": "new"}), ("2", 1, {"id": "no number"}))

    def stop(batch_id, output):
        raise RuntimeError(f"stopped after {output}")

    with pytest.raises(StreamingQueryException, match="stopped after main"):
        finish(streams.upsert_accounts(run, table, stop))
    finish(streams.upsert_accounts(run, table))
    assert names(table, [-5]) == {-5: "new"}
    assert run.warehouse.read(f"{streams.ACCOUNTS_TABLE}_error_records").count() == 1


def test_whole_feed(spark, small_tables):
    """Every account has the values of its newest fitting message, or else its stored ones."""
    newest = {}
    fitting = feed.messages_to_rows(spark, small_tables).where("error_message IS NULL")
    for r in fitting.drop("original_payload").collect():
        newest[r.id] = max(newest.get(r.id, ((),)), ((r.event_time, r.message_id), str(r[3:])), key=lambda v: v[0])
    stored = {r.id: str(tuple(r)) for r in spark.read.parquet(f"{small_tables}/account_rows.parquet").collect()}
    found = streams.upsert_latest_accounts(spark, small_tables).collect()
    assert len(found) == len({*stored, *newest})
    assert {r.id: str(tuple(r)) for r in found} == stored | {i: text for i, (_, text) in newest.items()}
