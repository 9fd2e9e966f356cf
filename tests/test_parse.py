import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.jsontext import PARSE_ERROR_PREFIX
from sluice.operators import envelope as env
from sluice.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 7, 179575)


def messages(spark, payloads):
    rows = [(str(i), "t", T0, None, {"a": "1"}, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


PARSES = [
    (b'{"id":"a"}', {"id": "a"}),
    (b"{}", {}),
    (b'{"id":null}', {"id": None}),
    (b'{"id":"a","id":"b"}', {"id": "b"}),
    (b'{"id":"a"} junk', {"id": "a"}),
    (b'{"id":"a"}{"id":"b"}', {"id": "a"}),
    (b' \n {"id":1}', {"id": 1}),
]
FAILS = [b'[{"id":"a"}]', b"42", b'"x"', b"null", b'{"id":"a"', b'{"id":"a",}', b"{'id':'a'}",
         b'{"id":NaN}', b"", b"   ", b'{"a":"x\ty"}', None]


def test_leading_object_parses(spark):
    import json

    df = env.messages_to_records(messages(spark, [p for p, _ in PARSES]))
    got = {r.message_id: json.loads(r.j) for r in df.select("message_id", F.to_json("record").alias("j")).collect()}
    for i, (_, expected) in enumerate(PARSES):
        assert got[str(i)] == expected


def test_non_objects_fail_with_error_text(spark):
    df = env.messages_to_records(messages(spark, FAILS)).collect()
    assert all(r.record is None for r in df)
    for r, payload in zip(sorted(df, key=lambda r: int(r.message_id)), FAILS):
        text = "null" if payload is None else payload.decode()
        assert r.error_message == PARSE_ERROR_PREFIX + text


def test_invalid_utf8_is_replaced_once_per_run(spark):
    row = env.wrap_messages(messages(spark, [b"a\xffb", b"\xe2\x82"])).orderBy("message_id").collect()
    assert row[0].payload == "a�b"
    assert row[1].payload == "�"
    assert bytes(row[0].original_payload) == b"a\xffb"


def test_strict_parse_raises(spark):
    df = env.parse_strict(env.wrap_messages(messages(spark, [b'{"a":1}', b"nope"])))
    with pytest.raises(Exception):
        df.count()


def test_kafka_rows_map_to_messages(spark):
    from sluice.sources.messages import MESSAGE_COLUMNS, from_kafka

    # A made-up Kafka record, shaped like the Kafka source's rows.
    kafka = spark.createDataFrame(
        [(b"k1", b'{"id":1}', "updates", 3, 42, T0, [("origin", b"edge")])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key:string,value:binary>>",
    )
    row = from_kafka(kafka).collect()[0]
    assert tuple(from_kafka(kafka).columns) == MESSAGE_COLUMNS
    assert row.message_id == "updates:3:42" and row.ordering_key == "k1"
    assert row.attributes == {"origin": "edge"} and bytes(row.payload) == b'{"id":1}'
    parsed = env.messages_to_records(from_kafka(kafka)).collect()[0]
    assert parsed.error_message is None
