"""Typed account rows from Spark against values computed in plain Python."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bruteforce_check import first_refusal, parse_leading_object, typed_account
from sluice.plans import feed


def test_typed_rows_match(spark, small_tables):
    schema = next(
        json.loads(r["schema_json"])
        for r in pq.read_table(f"{small_tables}/table_schemas.parquet").to_pylist()
        if r["table_spec"].endswith("ingest.accounts")
    )
    expected = {}
    for m in pq.read_table(f"{small_tables}/inbound_messages.parquet").to_pylist():
        if not m["topic"].endswith("/topics/account-updates") or m["payload"] is None:
            continue
        text = m["payload"].decode("utf-8", "replace")
        obj = parse_leading_object(text)
        if obj is not None and first_refusal(obj, schema) == (None, None):
            exact = json.JSONDecoder(parse_float=Decimal).raw_decode(text.lstrip(" \t\n\r"))[0]
            expected[m["message_id"]] = typed_account(exact)
    rows = feed.messages_to_rows(spark, small_tables).where(F.col("error_message").isNull())
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    got = rows.select(
        "message_id", "id", "name", "active", F.base64("avatar").alias("avatar"), F.col("opened").cast("string").alias("opened"),
        F.date_format("local_seen", fmt).alias("local_seen"), "score", F.col("balance").cast("string").alias("balance"),
        "tags", "cutoff", F.date_format("updated_at", fmt).alias("updated_at"), "region_code", F.col("profile.tier").alias("tier"),
    ).collect()
    assert expected and {r.message_id for r in got} == set(expected)
    for r in got:
        want = expected[r.message_id]
        have = r.asDict()
        have.pop("message_id")
        have["tags"] = list(have["tags"])
        assert have == want, r.message_id
