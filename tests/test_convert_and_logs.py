import json
import math

import pytest
from pyspark.sql import functions as F
from sluice.operators.errorlog import decode_entries, encode_entries


def table(spark):
    return spark.sql(
        """select * from values
        (1, 'a<b>', cast(1.5 as double), x'00FF', array('x', null), named_struct('tier', cast(null as bigint), 'note', 'n')),
        (2, null, cast('NaN' as double), null, array(), null)
        as t(id, name, score, raw, tags, profile)"""
    )


def test_error_log_round_trip(spark):
    # Log lines below are made up for the test.
    lines = spark.createDataFrame(
        [
            ('{"message":"m1","stacktrace":null,"data":"d\\n1"}',),
            ('{"data":{"x":1},"message":"m2","severity":"high"}',),
            ('{"message":"m3"}',),
            ('{"message":null,"data":1}',),
            ('[{"message":"m","data":1}]',),
            ('{"message":"m","data":1} trailing',),
            ("",),
        ],
        "line string",
    )
    decoded = decode_entries(lines).collect()
    valid = [r for r in decoded if r.valid]
    assert [(r.message, r.data) for r in valid] == [("m1", "d\n1"), ("m2", '{"x":1}')]
    again = decode_entries(encode_entries(lines_of(decoded, spark)).withColumnRenamed("json", "line")).collect()
    assert [(r.message, r.stacktrace, r.data) for r in again] == [(r.message, r.stacktrace, r.data) for r in valid]


def lines_of(decoded, spark):
    return spark.createDataFrame(
        [(r.message, r.stacktrace, r.data) for r in decoded if r.valid], "message string, stacktrace string, data string"
    ).where(F.col("message").isNotNull())
