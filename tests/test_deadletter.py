import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sluice.operators import deadletter as dl
from sluice.operators import envelope as env
from sluice.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 7, 179575)


def test_message_deadletter_rows(spark):
    rows = [
        ("1", "t", T0, None, {"b": "2", "a": "1"}, b'{"id":'),
        ("2", "t", T0, None, None, b"a\xffb"),
        ("3", "t", T0, None, {}, None),
    ]
    failed = env.failures(env.messages_to_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    out = {r.errorMessage: r for r in dl.message_deadletter_rows(failed).collect()}
    first = out['Failed to serialize json to table row: {"id":']
    assert first.payloadString == '{"id":' and [(e.key, e.value) for e in first.attributes] == [("a", "1"), ("b", "2")]
    assert first.timestamp.microsecond == 179000 and first.stacktrace
    second = out["Failed to serialize json to table row: a�b"]
    assert second.attributes == [] and bytes(second.payloadBytes) == b"a\xffb"
    third = out["Failed to serialize json to table row: null"]
    assert third.payloadString is None and third.payloadBytes is None


def test_string_deadletters_and_messages(spark):
    env_rows = spark.createDataFrame(
        [("é", "x", "boom", None, T0), ("{}", "{}", None, None, T0)],
        "original string, payload string, error_message string, stacktrace string, event_time timestamp",
    )
    rows = dl.string_deadletter_rows(env_rows).orderBy("payloadString").collect()
    assert bytes(rows[1].payloadBytes) == "é".encode() and rows[1].attributes is None
    counted = Observation()
    msgs = {bytes(r.payload): r.attributes for r in dl.deadletter_messages(env_rows, counted).collect()}
    assert counted.get == {"total-failed-messages": 2}
    assert msgs["é".encode()] == {"timestamp": "2024-01-01 00:00:07.179000", "errorMessage": "boom"}
    assert msgs[b"{}"] == {"timestamp": "2024-01-01 00:00:07.179000"}


def test_attribute_entries_never_null(spark):
    df = spark.createDataFrame([({"note": "x", "Content-Type": "y"},), (None,), ({},)], "m map<string,string>")
    got = [r.e for r in df.select(dl.attribute_entries(F.col("m")).alias("e")).collect()]
    assert [e.key for e in got[0]] == ["Content-Type", "note"] and got[1] == [] and got[2] == []
