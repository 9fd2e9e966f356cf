"""Only rows that really changed are reported and published."""

import json

from sluice.operators.changes import changed_rows
from sluice.plans import accounts, streams

SCHEMA = "id bigint, score double, tags array<string>, raw binary, profile struct<tier:bigint,note:string>"


def test_equal_values_are_no_change(spark):
    before = [
        (1, 0.0, None, b"a", (1, None)), (2, None, ["a"], None, None), (3, 1.0, ["a", None], b"a", (1, "n")), (4, 1.0, [], None, (None, None)),
    ]
    after = [
        (1, -0.0, [], b"a", (1, None)), (2, 0.0, [], b"", None), (3, 1.0, ["a", None], b"a", (1, "m")), (4, 1.0, None, None, (None, None)),
        (5, None, None, None, None),
    ]
    found = changed_rows(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA), "id").collect()
    assert {r.id: (r.change, r.changed_columns) for r in found} == {
        2: ("changed", ["score", "tags", "raw"]), 3: ("changed", ["profile"]), 5: ("added", None),
    }
    assert changed_rows(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA), "id").count() == 0


def plain(column, value):
    """A value as it is compared: absent lists as empty ones."""
    return [] if column == "tags" and value is None else value


def test_whole_feed(spark, small_tables):
    before = {r.id: r.asDict(True) for r in spark.read.parquet(f"{small_tables}/account_rows.parquet").collect()}
    after = {r.id: r.asDict(True) for r in streams.upsert_latest_accounts(spark, small_tables).collect()}
    expected = {}
    for i, row in after.items():
        # NaN, which equals itself here, is compared by its text.
        same = lambda a, b: a == b or str(a) == str(b) == "nan"
        differs = [c for c in row if i in before and not same(plain(c, row[c]), plain(c, before[i][c]))]
        if i not in before or differs:
            expected[i] = differs or None
    found = accounts.publish_account_changes(spark, small_tables).collect()
    assert len(found) == len(expected) > 0
    assert {r.id: r.changed_columns for r in found} == expected
    assert all(r.change == ("changed" if r.id in before else "added") for r in found)
    for r in found:
        document = json.loads(r.document)
        assert document["id"] == r.id and document.get("name") == after[r.id]["name"]
        assert set(document) == {c for c, v in after[r.id].items() if v is not None}
