import json

from pyspark.sql import functions as F

from sluice.functions.jsontext import parse_object
from sluice.operators.declared_schema import parse_declared_schema
from sluice.operators.schema_check import RecordCheck

SCHEMA = json.dumps([
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "ok", "type": "BOOLEAN", "mode": "NULLABLE"},
    {"name": "raw", "type": "BYTES", "mode": "NULLABLE"},
    {"name": "day", "type": "DATE", "mode": "NULLABLE"},
    {"name": "wall", "type": "DATETIME", "mode": "NULLABLE"},
    {"name": "score", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "amount", "type": "NUMERIC", "mode": "NULLABLE"},
    {"name": "tags", "type": "STRING", "mode": "REPEATED"},
    {"name": "clock", "type": "TIME", "mode": "NULLABLE"},
    {"name": "seen", "type": "TIMESTAMP", "mode": "NULLABLE"},
    {"name": "other", "type": "INT64", "mode": "NULLABLE"},
    {"name": "props", "type": "RECORD", "mode": "NULLABLE",
     "fields": [{"name": "k", "type": "INTEGER", "mode": "NULLABLE"}]},
])

CASES = [
    ('{"id": 1}', None, None),
    ('{"id": "12"}', None, None),
    ('{"ID": 1, "Ok": "TRUE"}', None, None),
    ('{"id": 1, "Id": 2}', "duplicate_field", "Id"),
    ('{"id": 1, "nope": 2, "ok": "yes"}', "unknown_field", "nope"),
    ('{"ok": true}', "missing_required", "id"),
    ('{"id": null}', "missing_required", "id"),
    ('{"id": 1.5}', "type_mismatch", "id"),
    ('{"id": true}', "type_mismatch", "id"),
    ('{"id": 1, "ok": "yes"}', "type_mismatch", "ok"),
    ('{"id": 1, "day": "2024"}', "type_mismatch", "day"),
    ('{"id": 1, "clock": "25:61:00"}', "type_mismatch", "clock"),
    ('{"id": 1, "tags": [1, "x", null]}', "type_mismatch", "tags"),
    ('{"id": 1, "amount": "123456789012345678901234567890.5"}', "type_mismatch", "amount"),
    ('{"id": 1, "amount": "1.0000000001"}', "type_mismatch", "amount"),
    ('{"id": 1, "amount": 1e-10}', "type_mismatch", "amount"),
    ('{"id": 1, "amount": 1e30}', "type_mismatch", "amount"),
    ('{"id": 1, "amount": "1e2"}', None, None),
    ('{"id": 1, "amount": 1.5e-8}', None, None),
    ('{"id": 1, "amount": "0.10000000000"}', None, None),
    ('{"id": 1, "amount": -0e50}', None, None),
    ('{"id": 1, "props": {"k": "x"}}', "type_mismatch", "props.k"),
    ('{"id": 1, "props": {"zz": 1}}', "unknown_field", "props.zz"),
    ('{"id": 1, "props": "gold"}', "type_mismatch", "props"),
    ('{"id": 1, "seen": "2026-03-01T23:56:52.021+00:00", "wall": "2026-03-01 23:26:23.846348"}', None, None),
    ('{"id": 1, "seen": "yesterday"}', "type_mismatch", "seen"),
    ('{"id": 1, "other": 5, "raw": "AP8Q", "score": "1e3"}', None, None),
    ('{"id": 1, "raw": "not base64!"}', "type_mismatch", "raw"),
]


def check_all(spark, texts):
    check = RecordCheck(parse_declared_schema("t", SCHEMA))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    parsed = df.withColumn("record", parse_object(F.col("text")))
    return check, check.check(parsed, "record", typed="row").orderBy("i").collect()


def test_first_reason_and_location(spark):
    _, rows = check_all(spark, [c[0] for c in CASES])
    for row, (text, reason, location) in zip(rows, CASES):
        assert (row.reason, row.location) == (reason, location), text


def test_typed_values(spark):
    _, rows = check_all(spark, [
        '{"id": "12", "ok": "True", "raw": "AP8Q", "day": "2024-02-29", "amount": "999999999.999999999",'
        ' "tags": null, "seen": "2026-03-02 00:49:59", "other": 5, "props": {"K": 3}}',
    ])
    row = rows[0].row
    assert row.id == 12 and row.ok is True and bytes(row.raw) == b"\x00\xff\x10"
    assert str(row.day) == "2024-02-29" and str(row.amount) == "999999999.999999999"
    assert row.tags == [] and row.other == "5" and row.props.k == 3
    assert row.seen.isoformat().startswith("2026-03-02T00:49:59")


def test_refused_rows_have_no_typed_row(spark):
    _, rows = check_all(spark, ['{"id": 1.5}', "not json"])
    assert rows[0].row is None and rows[1].row is None and rows[1].reason is None


def test_declared_schema_types(spark):
    schema = parse_declared_schema("t", SCHEMA)
    types = {f.name: f.dataType.simpleString() for f in schema.struct_type().fields}
    assert types["other"] == "string" and types["wall"] == "timestamp_ntz"
    assert types["amount"] == "decimal(38,9)" and types["props"] == "struct<k:bigint>"
    assert types["tags"] == "array<string>"
