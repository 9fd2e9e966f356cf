import uuid

import pytest

from sluice.session import new_run_dir
from sluice.sinks import tables as sink
from sluice.sources.tables import Warehouse


def test_disposition_matrix(spark):
    rows = spark.range(3).selectExpr("id", "cast(id as string) as name")
    wh = Warehouse(spark, new_run_dir(spark, "wh"), prefix=f"t{uuid.uuid4().hex[:6]}_")
    assert sink.write_table(wh, "p:d.a", rows) == "created"
    assert sink.write_table(wh, "p:d.a", rows) == "appended"
    assert sink.write_table(wh, "p:d.a", rows, sink.WRITE_TRUNCATE) == "replaced"
    assert wh.read("p:d.a").count() == 3
    with pytest.raises(sink.TableNotEmpty):
        sink.write_table(wh, "p:d.a", rows, sink.WRITE_EMPTY)
    with pytest.raises(sink.TableMissing):
        sink.write_table(wh, "p:d.b", rows, sink.WRITE_APPEND, sink.CREATE_NEVER)
    assert not wh.exists("p:d.b")
    with pytest.raises(sink.DispositionError):
        sink.write_table(wh, "p:d.c", rows, "write_append")


def test_deadletter_table_default(spark):
    assert sink.resolve_deadletter_table(None, "d.t") == "d.t_error_records"
    assert sink.resolve_deadletter_table("", "d.t") == ""


def test_routed_write_sends_each_row_once(spark):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("active", T.BooleanType()), T.StructField("region_code", T.StringType())
    ])
    rows = spark.createDataFrame(
        [(1, True, "R01"), (2, False, "R01"), (3, True, "R02"), (4, None, "R02"), (5, True, None), (6, True, "R01")], schema
    )
    root = new_run_dir(spark, "routed")
    wh = Warehouse(spark, f"{root}/wh", prefix=f"t{uuid.uuid4().hex[:6]}_")
    counts = sink.write_routed(wh, rows, "p:ingest.accounts", "ingest_{region_code}", "accounts_{ACTIVE}", schema, f"{root}/routed")
    got = {(r.dataset, r.table_name): r.rows for r in counts.collect()}
    assert got == {
        ("ingest_R01", "accounts_true"): 2,
        ("ingest_R01", "accounts_false"): 1,
        ("ingest_R02", "accounts_true"): 1,
        ("ingest", "accounts"): 2,
    }
    assert sorted(r.id for r in wh.read("p:ingest_R01.accounts_true").collect()) == [1, 6]


def test_routed_files_follow_size(spark):
    """Rows of few routes over many tasks end in one file a route, but a large route in several."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("region_code", T.StringType())])
    small = spark.range(400, numPartitions=40).selectExpr("id", "concat('R', id % 4) as region_code")
    root = new_run_dir(spark, "routed")
    wh = Warehouse(spark, f"{root}/wh", prefix=f"t{uuid.uuid4().hex[:6]}_")
    files = lambda table: len(wh.read(table).inputFiles())

    def write(rows):
        sink.write_routed(wh, rows, "p:d.rest", "d_{region_code}", "t", schema, f"{root}/routed")

    write(small)
    assert [files(f"p:d_R{i}.t") for i in range(4)] == [1] * 4
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100000")
    try:
        write(spark.range(200_000, numPartitions=10).selectExpr("id", "'big' as region_code"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert files("p:d_big.t") > 1
    assert wh.read("p:d_big.t").distinct().count() == 200_000


def test_day_partitions_follow_the_named_time(spark):
    import datetime as dt

    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("reading_ts", T.TimestampType())])
    utc = dt.timezone.utc
    rows = spark.createDataFrame(
        [
            ("a", dt.datetime(2026, 3, 5, 23, 59, tzinfo=utc), dt.datetime(2026, 3, 6, 0, 1, tzinfo=utc)),
            ("b", dt.datetime(2026, 3, 2, 1, 0, tzinfo=utc), dt.datetime(2026, 3, 5, 0, 0, tzinfo=utc)),
        ],
        "device_id string, reading_ts timestamp, event_time timestamp",
    )
    wh = Warehouse(spark, new_run_dir(spark, "parts"), prefix=f"t{uuid.uuid4().hex[:6]}_")
    sink.write_time_partitioned(wh, "p:d.r", rows, "Time", "reading_ts", schema=schema)
    got = {r.device_id: str(r.partition_date) for r in wh.read("p:d.r").collect()}
    assert got == {"a": "2026-03-05", "b": "2026-03-02"}
    sink.write_time_partitioned(wh, "p:d.s", rows, "Time", None, schema=schema)
    got = {r.device_id: str(r.partition_date) for r in wh.read("p:d.s").collect()}
    assert got == {"a": "2026-03-06", "b": "2026-03-05"}


def test_routed_write_keeps_odd_names_and_existing_rows(spark):
    from pyspark.sql import types as T

    from sluice.sources.tables import TableRef

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("region_code", T.StringType())])
    regions = ["007", "1.5", "eu/west", "r01", "R01", None]
    rows = spark.createDataFrame(list(enumerate(regions)), schema)
    root = new_run_dir(spark, "routed")
    wh = Warehouse(spark, f"{root}/wh", prefix=f"t{uuid.uuid4().hex[:6]}_")
    sink.write_table(wh, "p:ingest.accounts", spark.createDataFrame([(99, "old")], schema))
    for _ in range(2):
        counts = sink.write_routed(wh, rows, "p:ingest.accounts", "{region_code}", "t{region_code}", schema, f"{root}/routed")
        assert sorted(r.rows for r in counts.collect()) == [1] * 6
    assert sorted(r.id for r in wh.read("p:ingest.accounts").collect()) == [5, 5, 99]
    for i, region in enumerate(regions[:5]):
        assert [r.id for r in wh.read(TableRef("p", region, f"t{region}")).collect()] == [i, i]


def test_repeated_load_replaces_its_own_rows(spark):
    import datetime as dt

    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])
    days = [dt.date(2026, 3, 5), None, dt.date(2026, 3, 6)]
    rows = spark.createDataFrame(list(enumerate(days)), schema)
    wh = Warehouse(spark, new_run_dir(spark, "loads"), prefix=f"t{uuid.uuid4().hex[:6]}_")
    for table, split_by in (("p:d.plain", ()), ("p:d.daily", ("day",))):
        wh.create(table, schema, split_by)
        for load in ("a", "b", "b", "a"):
            wh.insert(table, rows, load=load)
        assert sorted((r.id, r.day) for r in wh.read(table, besides="a").collect()) == list(enumerate(days))
        assert wh.read(table).count() == 6
        wh.insert(table, rows.limit(1), overwrite=True)
        assert [r.id for r in wh.read(table).collect()] == [0]


def test_deeply_nested_records_are_listed(spark):
    import json

    from sluice.operators.declared_schema import declared_fields

    field = {"name": "f6", "type": "STRING", "mode": "NULLABLE"}
    for level in range(5, 0, -1):
        field = {"name": f"f{level}", "type": "RECORD", "mode": "NULLABLE", "fields": [field]}
    table = spark.createDataFrame([("p:d.t", json.dumps([field]))], "table_spec string, schema_json string")
    found = declared_fields(table).collect()
    assert [r.error for r in found] == [None] * 6
    assert max(r.path for r in found) == "f1.f2.f3.f4.f5.f6"


def test_only_a_lone_object_is_an_error_log_entry(spark):
    from sluice.functions.jsontext import with_exact_object

    # Deliberately broken lines, made up for the test.
    lines = ['{"a":1}', ' {"a":1} ', '{"a":1}]', '{"a":1}] junk', '{"a":1},{"b":2}', '{"a":1}} ', "[1]"]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    from pyspark.sql import functions as F

    found = with_exact_object(table, F.col("line"), "entry").where(F.col("entry").isNotNull()).select("i").collect()
    assert sorted(r.i for r in found) == [0, 1]
