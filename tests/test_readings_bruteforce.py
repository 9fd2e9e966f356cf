"""Readings loaded by the topic job against values computed in plain Python."""

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bruteforce_check import first_refusal, parse_leading_object
from sluice.plans import streams

START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _instant(text: str) -> str:
    stamp = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def test_loaded_readings_match(spark, small_tables):
    schema = next(
        json.loads(r["schema_json"])
        for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist()
        if r["table_spec"].endswith("ingest.readings")
    )
    expected = []
    for m in pq.read_table(f"{small_tables}/inbound_messages.parquet").to_pylist():
        if not m["topic"].endswith("/topics/sensor-readings") or m["publish_time"] < START or m["payload"] is None:
            continue
        obj = parse_leading_object(m["payload"].decode("utf-8", "replace"))
        if obj is None or first_refusal(obj, schema) != (None, None):
            continue
        by = {k.lower(): v for k, v in obj.items()}
        value = None if by.get("value") is None else float(by["value"])
        flags = [int(x) for x in (by.get("flags") or [])]
        expected.append((by["device_id"], _instant(by["reading_ts"]), value, by.get("unit"), flags))
    got = streams.ingest_from_topic_latest(spark, small_tables).select(
        "device_id", F.date_format("reading_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "value", "unit", "flags"
    )
    assert sorted(tuple(r[:4]) + (list(r[4]),) for r in got.collect()) == sorted(expected)
