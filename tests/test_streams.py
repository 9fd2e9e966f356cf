"""Laws of the streaming jobs over the smallest table set."""

from pyspark.sql import functions as F

from sluice.plans import streams


def _bag(df):
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def test_stream_equals_batch(spark, small_tables):
    streamed = streams.ingest_stream(spark, small_tables)
    batched = streams.ingest_batch_with_deadletter(spark, small_tables)
    assert _bag(streamed) == _bag(batched)


def test_restart_loses_and_repeats_nothing(spark, small_tables):
    whole = {
        "main": streams.ingest_stream(spark, small_tables).count(),
        "deadletter": streams.ingest_with_deadletter(spark, small_tables).count(),
    }
    for output in whole:
        resumed = streams.ingest_restart_resume(spark, small_tables, stop_after=output).collect()
        assert {r.target: r.rows for r in resumed} == whole


def test_stream_without_copies_loads_each_message_once(spark, small_tables):
    from sluice.operators.dedupe import dedupe_messages
    from sluice.plans.inputs import Inputs
    from sluice.streaming.ingest import checked_batch, main_rows

    inputs = Inputs(spark, small_tables)
    once = dedupe_messages(inputs.topic_messages(inputs.job(streams.LIVE_JOB)["input_topic"]))
    fitting = main_rows(checked_batch(once, inputs.check(streams.ACCOUNTS_TABLE)))
    assert _bag(streams.ingest_dedupe_stream(spark, small_tables)) == _bag(fitting)


def test_totals_pass_over_a_write_cut_short(spark):
    from sluice.session import new_run_dir
    from sluice.streaming.totals import TOTALS_SCHEMA, latest_totals

    out = new_run_dir(spark, "totals")
    assert latest_totals(spark, out).count() == 0
    for batch, n in ((9, 1), (10, 2)):
        spark.createDataFrame([("t", "inserted", n)], TOTALS_SCHEMA).write.parquet(f"{out}/batch_id={batch}/first")
    # A batch whose write never finished: files without Spark's success marker.
    unfinished = spark.createDataFrame([("t", "inserted", 3)], TOTALS_SCHEMA).write
    unfinished.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch_id=11/first")
    assert [r.messages for r in latest_totals(spark, out).collect()] == [2]


def test_routed_tables_hold_all_rows(spark, small_tables):
    contents = streams.routed_table_contents(spark, small_tables)
    staged = spark.read.parquet(f"{small_tables}/account_rows.parquet").count()
    assert contents.count() == staged + streams.ingest_stream(spark, small_tables).count()


def test_main_plus_deadletters_cover_the_topic(spark, small_tables):
    topic_rows = (
        spark.read.parquet(f"{small_tables}/inbound_messages.parquet")
        .where(F.col("topic").endswith("/topics/account-updates"))
        .count()
    )
    main = streams.ingest_stream(spark, small_tables).count()
    errors = streams.ingest_with_deadletter(spark, small_tables).count()
    assert main + errors == topic_rows


def test_truncate_applies_once_per_stream(spark, small_tables):
    import uuid

    from sluice.operators.declared_schema import parse_declared_schema
    from sluice.session import new_run_dir
    from sluice.sources.messages import publish, subscription_stream
    from sluice.sources.tables import Warehouse
    from sluice.streaming.ingest import IngestTarget, start_ingest

    schema = parse_declared_schema("p:d.notes", '[{"name": "id", "type": "STRING", "mode": "NULLABLE"}]')
    root = new_run_dir(spark, "truncate")
    wh = Warehouse(spark, f"{root}/wh", prefix=f"t{uuid.uuid4().hex[:6]}_")
    wh.create("p:d.notes", schema.struct_type())
    wh.insert("p:d.notes", spark.createDataFrame([("old",)], "id string"))
    # Payloads below are made up for the test.
    rows = [(f"m{i}", "t", None, None, None, f'{{"id":"n{i}"}}'.encode()) for i in range(6)]
    feed = spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp, ordering_key string, attributes map<string,string>, payload binary")
    publish(feed.withColumn("publish_time", F.current_timestamp()), f"{root}/topic", files=3)
    target = IngestTarget("p:d.notes", schema, write_disposition="WRITE_TRUNCATE")
    stream = subscription_stream(spark, f"{root}/topic", files_per_trigger=1)
    query = start_ingest(stream, wh, target, f"{root}/ckpt", with_deadletters=False)
    query.awaitTermination()
    ids = sorted(r.id for r in wh.read("p:d.notes").collect())
    assert ids == [f"n{i}" for i in range(6)]


def test_stream_dedupe_drops_redelivered_copies(spark):
    import datetime as dt

    from sluice.operators.dedupe import dedupe_message_stream
    from sluice.session import new_run_dir
    from sluice.sources.messages import MESSAGE_SCHEMA, publish, subscription_stream

    root = new_run_dir(spark, "dedupe")
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up messages: ids 1-4, with copies of 2 and 3 arriving in later files.
    first = [(str(i), "t", t0 + dt.timedelta(minutes=i), None, None, b"{}") for i in (1, 2, 3)]
    later = [(str(i), "t", t0 + dt.timedelta(minutes=i), None, None, b"{}") for i in (2, 3, 4)]
    publish(spark.createDataFrame(first, MESSAGE_SCHEMA), f"{root}/topic", files=1)
    publish(spark.createDataFrame(later, MESSAGE_SCHEMA), f"{root}/topic", files=1)
    stream = dedupe_message_stream(subscription_stream(spark, f"{root}/topic", files_per_trigger=1))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/ckpt")
        .trigger(availableNow=True)
        .start(f"{root}/out")
    )
    query.awaitTermination()
    ids = sorted(r.message_id for r in spark.read.parquet(f"{root}/out").collect())
    assert ids == ["1", "2", "3", "4"]
