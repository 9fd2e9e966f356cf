"""Hourly figures equal those of all readings at once, however late or often a reading arrives."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from bruteforce_check import first_refusal, parse_leading_object
from sluice.plans import readings, streams
from sluice.sources.messages import MESSAGE_SCHEMA, publish

TOPIC = "projects/lumen-data-dev/topics/sensor-readings"
UTC = dt.timezone.utc


def send(run, *sent):
    """Publish made-up readings (message id, time, value, unit) as one file."""
    rows = [
        (i, TOPIC, dt.datetime(2026, 3, 9, tzinfo=UTC), None, None, json.dumps({"device_id": "d", "reading_ts": t, "value": v, "unit": u}).encode())
        for i, t, v, u in sent
    ]
    publish(run.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), run.topic(TOPIC))


def figures(rollup):
    return {(r.unit, str(r.hour)[:13]): (r.readings, r.min_value, r.max_value, r.avg_value) for r in rollup.read().collect()}


def test_late_readings_correct_their_hour(spark, small_tables):
    run = streams.new_run(spark, small_tables)
    rollup = readings.hourly_readings(run)
    send(run, ("1", "2026-03-05T10:59:59Z", 1.0, "C"), ("2", "2026-03-05T11:00:00Z", None, None), ("3", "2026-03-05T13:30:00+02:00", 5.0, "c"))

    def stop(batch_id, output):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        streams.run_to_end(readings.roll_up_readings(run, rollup, stop))
    streams.run_to_end(readings.roll_up_readings(run, rollup))
    first = {("C", "2026-03-05 10"): (1, 1, 1, 1), (None, "2026-03-05 11"): (1, None, None, None), ("c", "2026-03-05 11"): (1, 5, 5, 5)}
    assert figures(rollup) == first
    # A copy, a late reading of the first hour and one of a day long before.
    send(run, ("1", "2026-03-05T10:59:59Z", 1.0, "C"), ("4", "2026-03-05T10:00:00Z", 4.0, "C"), ("5", "2020-01-01T00:00:00Z", 2.0, "C"))
    streams.run_to_end(readings.roll_up_readings(run, rollup))
    assert figures(rollup) == first | {("C", "2026-03-05 10"): (2, 1, 4, 2.5), ("C", "2020-01-01 00"): (1, 2, 2, 2)}


def test_whole_feed(spark, small_tables):
    schemas = {r["table_spec"]: json.loads(r["schema_json"]) for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist()}
    hours = {}
    for m in pq.read_table(f"{small_tables}/inbound_messages.parquet").to_pylist():
        if m["topic"] != TOPIC or m["payload"] is None:
            continue
        record = parse_leading_object(m["payload"].decode("utf-8", "replace"))
        if record is None or first_refusal(record, schemas[readings.READINGS_TABLE])[0]:
            continue
        by = {k.lower(): v for k, v in record.items()}
        at = dt.datetime.fromisoformat(by["reading_ts"].replace("Z", "+00:00"))
        at = at.astimezone(UTC) if at.tzinfo else at
        value = by.get("value")
        hour = (by["device_id"], by.get("unit"), at.strftime("%Y-%m-%d %H"))
        hours.setdefault(hour, {})[m["message_id"]] = None if value is None else float(value)
    found = {(r.device_id, r.unit, r.hour.strftime("%Y-%m-%d %H")): r for r in readings.readings_hourly_rollup(spark, small_tables).collect()}
    assert set(found) == set(hours) and hours
    for hour, sent in hours.items():
        values, row = [v for v in sent.values() if v is not None], found[hour]
        assert row.readings == len(sent)
        assert (row.min_value, row.max_value) == ((min(values), max(values)) if values else (None, None))
        assert row.avg_value == (pytest.approx(sum(values) / len(values)) if values else None)
