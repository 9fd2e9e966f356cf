"""Row documents and error-log decoding against plain-Python versions, over the given tables."""

import base64
import datetime as dt
import json
import math

import pyarrow.parquet as pq

from sluice.plans import errorlogs


def _document(row: dict) -> dict:
    """The JSON form of an accounts row: nulls left out, formats as documented."""
    out = {}
    for key, value in row.items():
        if value is None:
            continue
        if isinstance(value, bytes):
            value = base64.b64encode(value).decode()
        elif isinstance(value, dt.datetime):
            if value.tzinfo is not None:
                value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            else:
                value = value.strftime("%Y-%m-%dT%H:%M:%S.%f")
        elif isinstance(value, dt.date):
            value = value.isoformat()
        elif isinstance(value, dict):
            value = {k: v for k, v in value.items() if v is not None}
        out[key] = value
    return out


def _decode(line: str):
    def reject(name):
        raise ValueError(name)

    try:
        obj = json.loads(line, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("message"), str) or obj.get("data") is None:
        return None

    def as_text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v)

    return obj["message"], as_text(obj.get("stacktrace")), as_text(obj["data"])


def test_error_log_decoding_matches(spark, small_tables):
    lines = pq.read_table(f"{small_tables}/error_log_lines.parquet").to_pylist()
    got = {(r.log_file, r.line_no): r for r in errorlogs.decode_error_log(spark, small_tables).collect()}
    assert len(got) == len(lines)
    for line in lines:
        want = _decode(line["line"])
        have = got[(line["log_file"], line["line_no"])]
        assert have.valid is (want is not None), line["line"]
        if want is not None:
            assert have.message == want[0] and have.stacktrace == want[1]
            assert json.loads(have.data) == json.loads(want[2]) if want[2][:1] in "{[" else have.data == want[2]
