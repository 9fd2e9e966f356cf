"""Field paths of payloads compared with a walk in plain Python."""

import json
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import envelope as env
from sluice.operators.profile import profile_fields
from sluice.plans import feed
from sluice.plans.inputs import Inputs

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def paths(value, prefix=()):
    """Every (path, type) below a parsed JSON value."""
    if isinstance(value, list):
        return {found for element in value for found in paths(element, prefix)}
    if not isinstance(value, dict):
        return set()
    found = {(".".join((*prefix, k)), NAMES[type(v)]) for k, v in value.items()}
    return found.union(*(paths(v, (*prefix, k)) for k, v in value.items()))


def plain_profile(records, declared):
    counts = Counter((topic, *found) for topic, record in records for found in paths(record))
    known = {(topic, path.lower()) for topic, path in declared}
    rows = {(t, p, kind): (n, (t, p.lower()) in known) for (t, p, kind), n in counts.items()}
    sent = {(t, p.lower()) for t, p, _ in counts}
    return rows | {(t, p, None): (0, True) for t, p in declared if (t, p.lower()) not in sent}


def collected(frame):
    return {(r.topic, r.path, r.json_type): (r.messages, r.declared) for r in frame.collect()}


def test_nested_payloads(spark):
    deep = {"end": None}
    for _ in range(40):
        deep = {"d": [deep]}
    payloads = [
        {"a": 1, "A": 1.5, "b": {"c": [{"d": 1}, {"d": "x"}, [{"e": None}], 3]}},
        {"a": "[{", "b.c": True, "b": {"c": {}}, "": [[]]},
        {},
        deep,
    ]
    rows = [("t", json.dumps(p).encode()) for p in payloads] + [("t", b"[1]"), ("t", None), ("other", b'{"a": 1} {"b": 2}')]
    messages = spark.createDataFrame(rows, "topic string, payload binary").withColumns(
        {"publish_time": F.current_timestamp(), "attributes": F.lit(None).cast("map<string,string>")}
    )
    declared = [("t", "a"), ("t", "B.C.d"), ("t", "unsent.Path"), ("other", "b")]
    found = profile_fields(env.messages_to_records(messages), spark.createDataFrame(declared, "topic string, path string"))
    assert collected(found) == plain_profile([*(("t", p) for p in payloads), ("other", {"a": 1})], declared)


def test_whole_feed(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    parsed = feed.parse_json_failsafe(spark, small_tables).where("ok").select("topic", "record").collect()
    tables = {table: topic for topic, table in inputs.topic_tables().items()}
    fields = feed.declared_schema_fields(spark, small_tables).where("error IS NULL").collect()
    declared = [(tables[f.table_spec], f.path) for f in fields if f.table_spec in tables]
    want = plain_profile([(r.topic, json.loads(r.record)) for r in parsed], declared)
    assert collected(feed.payload_field_profile(spark, small_tables)) == want
