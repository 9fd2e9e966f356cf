"""Numbers keep the characters that their payload gave them."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions.jsontext import object_text
from sluice.operators import envelope as env
from sluice.operators.declared_schema import parse_declared_schema
from sluice.operators.schema_check import RecordCheck

TYPES = [("s", "STRING"), ("i", "INTEGER"), ("f", "FLOAT"), ("n", "NUMERIC")]
FIELDS = [{"name": n, "type": t, "mode": "NULLABLE"} for n, t in TYPES]
SCHEMA = [
    *FIELDS,
    {"name": "list", "type": "STRING", "mode": "REPEATED"},
    {"name": "inner", "type": "RECORD", "mode": "NULLABLE", "fields": FIELDS},
]


def checked(spark, *payloads):
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "message_id int, payload binary")
    rows = rows.withColumns({"publish_time": F.current_timestamp(), "attributes": F.lit(None).cast("map<string,string>")})
    check = RecordCheck.for_schema(parse_declared_schema("p:d.numbers", json.dumps(SCHEMA)))
    found = check.check(env.messages_to_records(rows), "record", typed="row")
    return found.withColumn("json", object_text(F.col("record"))).orderBy("message_id").collect()


LONG = "12345678901234567890123456789012345678901234"
NUMBERS = ["100.0", "1.50", "1e3", "1E-3", LONG, "1e400", "-0", "-0.0", "0", "12", "-1.25", "0.0000001", "9223372036854775807", "100000000000000000", "1000000000000000000000", "12345678901234567890.123456789"]


def test_text_fields_take_numbers_as_written(spark):
    found = checked(spark, *(f'{{"s": {n} , "list":[ {n},"{n}"], "inner": {{"s":{n}}}}}' for n in NUMBERS))
    assert [(r.row.s, r.row.list, r.row.inner.s) for r in found] == [(n, [n, n], n) for n in NUMBERS]
    assert [r.json for r in found] == [f'{{"inner":{{"s":{n}}},"list":[{n},"{n}"],"s":{n}}}' for n in NUMBERS]


@pytest.mark.parametrize(
    "number, value",
    [
        ("12345678901234567890123456789.123456789", "12345678901234567890123456789.123456789"),
        ("12345678901234567890123456789.1234567891", None),
        ("123456789012345678901234567890", None),
        ("1.10e1", "11"),
        ("0.1234567890", "0.123456789"),
        ("1e400", None),
        ("-0e50", "0"),
    ],
)
def test_exact_numbers(spark, number, value):
    for row in checked(spark, f'{{"n":{number}}}', f'{{"n":"{number}"}}'):
        assert (row.reason, row.row and row.row.n) == ((None, Decimal(value)) if value else ("type_mismatch", None))


def test_kinds_stay(spark):
    payloads = ['{"i":1.0}', '{"i":1e3}', '{"i":9223372036854775807,"f":1.0}', '{"i":9223372036854775808}', '{"i":-0}', '{"f":1e400}', '{"f":1.50e1}', '{"inner":1.0}']
    found = checked(spark, *payloads)
    assert [r.reason for r in found] == ["type_mismatch"] * 2 + [None, "type_mismatch", None, "type_mismatch", None, "type_mismatch"]
    assert (found[2].row.i, found[2].row.f, found[4].row.i, found[6].row.f) == (2**63 - 1, 1.0, 0, 15.0)


def test_strings_keep_their_characters(spark):
    texts = ['a "1.0", 2.0]', "\\", '\\"', '{"\0":"1.0"}', "\0", "é 1e3,  ", '":1.0}', "1.0"]
    found = checked(spark, *(json.dumps({"f": 1}).replace("1", "1.0")[:-1] + f', "s": {json.dumps(t)}}}' for t in texts))
    assert [r.row.s for r in found] == texts
    assert [json.loads(r.json) for r in found] == [{"f": 1, "s": t} for t in texts]


def test_what_is_no_object_still_fails(spark):
    payloads = ["1.0", "[1.0]", '{"f":1.0,}', '{"f":01.0}', '{"f":1.0,"s":"\x01"}', '{"f":1.0 2.0}', '{"f":+1.0}', '{"f":1.}', '{1.0:1.0}']
    assert [r.record for r in checked(spark, *payloads)] == [None] * len(payloads)
    assert checked(spark, ' {"f":1.0} "1.0')[0].row.f == 1.0


def test_objects_that_look_like_kept_numbers(spark):
    for payload in ('{"s": {"\\u0000": "5"}}', '{"s": {"\\u0000": "5"}, "f": 1.0}'):
        assert checked(spark, payload)[0].reason == "type_mismatch"
