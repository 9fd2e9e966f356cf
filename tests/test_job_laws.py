"""Laws and plain-Python versions for jobs whose results SQL cannot state."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bruteforce_check import first_refusal, parse_leading_object
from sluice.plans import feed, streams

TYPES = {"BOOLEAN": "BOOLEAN", "BYTES": "BINARY", "DATE": "DATE", "DATETIME": "TIMESTAMP_NTZ", "FLOAT": "DOUBLE",
         "INTEGER": "BIGINT", "NUMERIC": "DECIMAL(38,9)", "STRING": "STRING", "TIME": "STRING", "TIMESTAMP": "TIMESTAMP"}


def _flatten(fields, prefix=""):
    out = []
    for pos, f in enumerate(fields, 1):
        if any(f.get(k) is None for k in ("name", "type", "mode")):
            raise ValueError
        out.append((prefix + f["name"], pos, f["type"], f["mode"], _type(f), f["mode"] != "REQUIRED"))
        if f["type"] == "RECORD":
            out += _flatten(f.get("fields") or [], prefix + f["name"] + ".")
    return out


def _type(f):
    base = TYPES.get(f["type"], "STRING")
    if f["type"] == "RECORD":
        base = "STRUCT<" + ",".join(f"{g['name']}:{_type(g)}" for g in f.get("fields") or []) + ">"
    return f"ARRAY<{base}>" if f["mode"] == "REPEATED" else base


def test_declared_fields_match_python(spark, small_tables):
    expected = set()
    for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist():
        try:
            expected |= {(r["table_spec"], *row, None) for row in _flatten(json.loads(r["schema_json"]))}
        except ValueError:
            expected.add((r["table_spec"], None, None, None, None, None, None, "invalid field"))
    got = {tuple(r) for r in feed.declared_schema_fields(spark, small_tables).collect()}
    assert got == expected


def _fitting(small_tables, topic_suffix, table_suffix):
    schema = next(json.loads(r["schema_json"]) for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist()
                  if r["table_spec"].endswith(table_suffix))
    fit = refused = failed = 0
    for m in pq.read_table(f"{small_tables}/inbound_messages.parquet").to_pylist():
        if not m["topic"].endswith(topic_suffix):
            continue
        obj = parse_leading_object(None if m["payload"] is None else m["payload"].decode("utf-8", "replace"))
        if obj is None:
            failed += 1
        elif first_refusal(obj, schema) == (None, None):
            fit += 1
        else:
            refused += 1
    return fit, refused, failed


def test_published_deadletters_equal_shaped_messages(spark, small_tables):
    def bag(df):
        return sorted((bytes(r.payload), r.ts, r.err or "") for r in df.collect())

    shaped = feed.deadletter_messages(spark, small_tables).select(
        "payload", F.col("attributes")["timestamp"].alias("ts"), F.col("attributes")["errorMessage"].alias("err")
    )
    published = streams.publish_errors(spark, small_tables).select(
        "payload", F.col("attributes")["timestamp"].alias("ts"), F.col("attributes")["errorMessage"].alias("err")
    )
    replayed = streams.publish_and_replay_deadletters(spark, small_tables).select(
        "payload", F.col("timestamp_attr").alias("ts"), F.col("error_attr").alias("err")
    )
    assert bag(shaped) == bag(published) == bag(replayed)


def test_partitioned_and_routed_loads_add_up(spark, small_tables):
    fit, refused, failed = _fitting(small_tables, "/topics/sample-notes", "ingest.notes")
    assert sum(r.rows for r in streams.write_time_partitioned(spark, small_tables).collect()) == fit
    fit, refused, failed = _fitting(small_tables, "/topics/account-updates", "ingest.accounts")
    assert sum(r.rows for r in streams.write_routed(spark, small_tables).collect()) == fit
    routed = {r.target: r.rows for r in streams.ingest_routed_with_deadletter(spark, small_tables).collect()}
    assert sum(routed.values()) == fit + refused + failed
    assert routed["lumen-data-dev:ingest.accounts_error_records"] == refused + failed
