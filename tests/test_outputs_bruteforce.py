"""Whole rows of exports, failures and dead letters against plain-Python versions, over the given tables."""

import datetime as dt
import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from bruteforce_check import first_refusal, parse_leading_object
from sluice.operators import envelope as env
from sluice.plans import configured, errorlogs, feed, streams
from sluice.sources.messages import MESSAGE_SCHEMA

ACCOUNTS, READINGS = "/topics/account-updates", "/topics/sensor-readings"
PARSE_ERROR = "Failed to serialize json to table row: "


@pytest.fixture(scope="module")
def tables(small_tables):
    return lambda name: pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()


def decoded(payload):
    return None if payload is None else payload.decode("utf-8", "replace")


def millis(time):
    """Naive UTC time cut to milliseconds, as the dead-letter table stores it."""
    time = time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time
    return time.replace(microsecond=time.microsecond // 1000 * 1000)


def unparsed(tables, topic):
    return [m for m in tables("inbound_messages") if m["topic"].endswith(topic) and parse_leading_object(decoded(m["payload"])) is None]


def refused_accounts(tables):
    """``(message, record, reason, location)`` of account updates that the table refuses."""
    fields = {r["table_spec"]: r["schema_json"] for r in tables("table_schemas")}[feed.ACCOUNTS_TABLE]
    for m in tables("inbound_messages"):
        record = parse_leading_object(decoded(m["payload"])) if m["topic"].endswith(ACCOUNTS) else None
        if record is not None:
            reason, location = first_refusal(record, json.loads(fields))
            if reason:
                yield m, record, reason, location


def non_finite(row):
    return row["score"] is not None and not math.isfinite(row["score"])


def same_json(value):
    return json.dumps(value, sort_keys=True)


def test_strict_parsing_returns_records_or_fails(spark):
    # Payloads made up for the test.
    good = [("1", b' {"a": 1, "a": [null, "\xc3\xa9"]} rest'), ("2", b"{}"), ("2", b"{}")]
    parse = lambda rows: env.parse_strict(env.wrap_messages(spark.createDataFrame([(i, "t", None, None, None, p) for i, p in rows], MESSAGE_SCHEMA)))
    found = parse(good).selectExpr("message_id", "to_json(record) as record").collect()
    assert sorted((r.message_id, r.record) for r in found) == [("1", '{"a":[null,"é"]}'), ("2", "{}"), ("2", "{}")]
    for bad in (None, b"", b"[1]", b'{"a":'):
        with pytest.raises(PySparkException):
            parse([*good, ("3", bad)]).collect()


def test_refused_records_in_envelopes(spark, small_tables, tables):
    expected = Counter()
    for m, record, reason, location in refused_accounts(tables):
        expected[(same_json(record), reason, location.lower(), m["publish_time"].replace(tzinfo=None))] += 1
    found = Counter()
    for r in feed.wrap_insert_errors(spark, small_tables).collect():
        error = json.loads(r.error_message)
        assert r.original == r.payload and r.stacktrace is None and error["reason"] == r.reason and error["message"]
        found[(same_json(json.loads(r.original)), r.reason, error["location"].lower(), r.event_time)] += 1
    assert found == expected and expected


def test_parse_failures_in_a_new_error_table(spark, small_tables, tables):
    expected = Counter(
        (
            millis(m["publish_time"]), decoded(m["payload"]), m["payload"], str(sorted(m["attributes"] or [])),
            PARSE_ERROR + (decoded(m["payload"]) if m["payload"] is not None else "null"),
        )
        for m in unparsed(tables, ACCOUNTS)
    )
    found = streams.write_message_errors(spark, small_tables).collect()
    as_bytes = lambda b: None if b is None else bytes(b)
    assert Counter((r[0], r[1], as_bytes(r[2]), str(sorted(tuple(a) for a in r[3])), r[4]) for r in found) == expected and expected
    assert all(r.stacktrace for r in found)


def test_refusals_join_the_stored_errors(spark, small_tables, tables):
    stored = Counter((r["timestamp"].replace(tzinfo=None), r["payloadString"], r["errorMessage"]) for r in tables("error_records"))
    found = streams.write_string_errors(spark, small_tables).collect()
    added = Counter((r.timestamp, r.payloadString, r.errorMessage) for r in found)
    assert not stored - added
    added -= stored
    expected = Counter((millis(m["publish_time"]), same_json(record), reason) for m, record, reason, _ in refused_accounts(tables))
    got = Counter()
    for (time, text, error), n in added.items():
        got[(time, same_json(json.loads(text)), json.loads(error)["reason"])] += n
    assert got == expected and expected


def test_error_log_holds_every_parse_failure(spark, small_tables, tables):
    texts = ["null" if m["payload"] is None else decoded(m["payload"]) for m in unparsed(tables, READINGS)]
    found = errorlogs.write_error_log(spark, small_tables).collect()
    assert Counter((r.message, r.data) for r in found) == Counter((PARSE_ERROR + t, t) for t in texts) and texts


def test_user_function_on_every_payload(spark, small_tables, tables):
    expected = Counter()
    for m in tables("inbound_messages"):
        text, ok = decoded(m["payload"]), True
        try:
            text = text if text is None else configured.unwrap_single_object(text)
        except ValueError:
            ok = False
        expected[(m["message_id"], m["topic"], text, ok)] += 1
    found = configured.transform_payload_report(spark, small_tables).collect()
    assert Counter((r.message_id, r.topic, r.payload, r.ok) for r in found) == expected
    assert all(r.ok == (r.error_message is None) == (r.stacktrace is None) for r in found)
