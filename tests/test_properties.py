"""Property tests: many generated cases per Spark job."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bruteforce_check import parse_leading_object
from sluice.operators import deadletter as dl
from sluice.operators import envelope as env
from sluice.operators.errorlog import decode_entries, encode_entries
from sluice.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**70), 2**70), text)
objects = st.dictionaries(text, st.one_of(scalars, st.lists(scalars, max_size=3)), max_size=5)
payloads = st.one_of(
    objects.map(lambda o: json.dumps(o, ensure_ascii=False).encode()),
    objects.map(lambda o: (json.dumps(o) + " trailing").encode()),
    text.map(lambda t: t.encode()),
    st.binary(max_size=40),
    st.none(),
)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(payloads, min_size=1, max_size=60))
def test_parse_matches_python_and_keeps_bytes(spark, cases):
    rows = [(str(i), "t", T0, None, None, p) for i, p in enumerate(cases)]
    parsed = env.messages_to_records(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    dead = dl.message_deadletter_rows(env.failures(parsed).withColumn("event_time", F.lit(T0)))
    got = {r.message_id: r.j for r in parsed.select("message_id", F.to_json("record").alias("j")).collect()}
    failures = [bytes(r.payloadBytes) if r.payloadBytes is not None else None for r in dead.collect()]
    expected_failures = []
    for i, payload in enumerate(cases):
        want = parse_leading_object(None if payload is None else payload.decode("utf-8", "replace"))
        have = got[str(i)]
        if want is None:
            assert have is None, payload
            expected_failures.append(payload)
        else:
            assert json.loads(have) == want, payload
    # Every failure is dead-lettered with exactly the bytes that arrived.
    def order(b):
        return (b is not None, b or b"")

    assert sorted(failures, key=order) == sorted(expected_failures, key=order)


@SLOW
@given(st.lists(st.tuples(text, st.one_of(st.none(), text), text), min_size=1, max_size=60))
def test_decode_inverts_encode(spark, entries):
    df = spark.createDataFrame(entries, "message string, stacktrace string, data string")
    lines = encode_entries(df).withColumnRenamed("json", "line")
    back = decode_entries(lines).collect()
    assert all(r.valid for r in back)
    def order(entry):
        return tuple((x is not None, x or "") for x in entry)

    assert sorted(((r.message, r.stacktrace, r.data) for r in back), key=order) == sorted(entries, key=order)
