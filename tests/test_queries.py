"""Laws of the feed reports over the smallest table set."""

from pyspark.sql import functions as F

from sluice.plans import feed, inputs, jobs


def test_outcomes_sum_to_topic_rows(spark, small_tables):
    summary = feed.ingest_outcome_summary(spark, small_tables)
    per_topic = {r.topic: r.n for r in summary.groupBy("topic").agg(F.sum("messages").alias("n")).collect()}
    counted = spark.read.parquet(f"{small_tables}/inbound_messages.parquet").groupBy("topic").count().collect()
    assert per_topic == {r.topic: r["count"] for r in counted}


def test_split_outcomes_covers_every_row(spark, small_tables):
    sides = feed.split_outcomes(spark, small_tables)
    failures = sides.where(F.col("side") == "failure").count()
    assert failures == feed.union_failures(spark, small_tables).count()


def test_dedupe_keeps_one_per_key(spark, small_tables):
    deduped = feed.dedupe_redelivered_messages(spark, small_tables)
    assert deduped.count() == deduped.select("topic", "message_id").distinct().count()


def test_invalid_jobs_are_flagged(spark, small_tables):
    errors = {r.job_name: r.error for r in jobs.validate_job_options(spark, small_tables).collect()}
    assert errors["orphan-sub"] == "missing_source"
    assert errors["readings-typo"] == "unknown_write_disposition"
    assert errors["notes-backfill"] == "empty_deadletter_table"


def test_feed_is_dealt_over_the_given_number_of_tasks(spark, small_tables):
    spark.conf.set(inputs.FEED_PARTITIONS, "3")
    try:
        dealt = inputs.Inputs(spark, small_tables).messages
        assert dealt.rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(inputs.FEED_PARTITIONS)
    assert dealt.count() == inputs.Inputs(spark, small_tables).messages.count()
