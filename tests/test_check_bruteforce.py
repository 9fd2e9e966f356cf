"""Spark's parse and schema check against a row-at-a-time Python version, message by message."""

import json

import pyarrow.parquet as pq

from bruteforce_check import first_refusal, parse_leading_object
from sluice.plans import feed


def test_every_message_matches(spark, small_tables):
    schemas = {r["table_spec"]: json.loads(r["schema_json"]) for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist()}
    topic_table = {}
    for job in pq.read_table(f"{small_tables}/ingest_jobs.parquet").to_pylist():
        if job["input_topic"] and job["output_table_spec"]:
            topic_table.setdefault(job["input_topic"], job["output_table_spec"])
    parsed = {(r.message_id, r.topic): r.ok for r in feed.parse_json_failsafe(spark, small_tables).collect()}
    checked = {(r.message_id, r.topic): (r.reason, r.location) for r in feed.check_against_schema(spark, small_tables).collect()}
    messages = pq.read_table(f"{small_tables}/inbound_messages.parquet").to_pylist()
    assert messages
    for m in messages:
        key = (m["message_id"], m["topic"])
        text = None if m["payload"] is None else m["payload"].decode("utf-8", "replace")
        obj = parse_leading_object(text)
        assert parsed[key] == (obj is not None), key
        if obj is None:
            continue
        reason, location = first_refusal(obj, schemas[topic_table[m["topic"]]])
        got_reason, got_location = checked[key]
        assert got_reason == reason, key
        if reason == "duplicate_field":
            # Any key of the colliding group names the offence.
            assert got_location.lower() == location.lower(), key
        else:
            assert got_location == location, key
