"""Queries compared with plain SQL run by DuckDB over the same tables."""

import duckdb

from sluice.plans import deadletters


def duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_copies_match_sql(spark, small_tables):
    ours = sorted(r.copies for r in deadletters.dedupe_deadletter_records(spark, small_tables).collect())
    theirs = sorted(r[-1] for r in duck(small_tables, deadletters.DEADLETTER_COPIES_SQL, ["error_records"]))
    assert ours == theirs


def test_job_validation_matches_sql(spark, small_tables):
    from sluice.plans import jobs

    ours = sorted(tuple(r) for r in jobs.validate_job_options(spark, small_tables).collect())
    theirs = sorted(duck(small_tables, jobs.VALIDATE_JOBS_SQL, ["ingest_jobs"]))
    assert ours == theirs


def test_dedupe_and_entries_match_sql(spark, small_tables):
    from sluice.plans import feed

    ours = sorted((r.topic, r.message_id) for r in feed.dedupe_redelivered_messages(spark, small_tables).collect())
    theirs = sorted((r[0], r[1]) for r in duck(small_tables, feed.DISTINCT_MESSAGES_SQL, ["inbound_messages"]))
    assert ours == theirs
    ours = sorted((r.message_id, [(e.key, e.value) for e in r.entries]) for r in feed.attributes_to_entries(spark, small_tables).collect())
    theirs = sorted(
        (r[0], [(e["key"], e["value"]) for e in r[1]])
        for r in duck(small_tables, feed.ATTRIBUTE_ENTRIES_SQL, ["inbound_messages"])
    )
    assert ours == theirs


def test_deadletter_summary_matches_sql(spark, small_tables):
    ours = sorted(
        (str(r.day), r.kind, r.reason, r.rows, r.distinct_payloads)
        for r in deadletters.deadletter_summary(spark, small_tables).collect()
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW error_records AS SELECT * FROM '{small_tables}/error_records.parquet'")
    theirs = sorted((str(r[0]), r[1], r[2], r[3], r[4]) for r in con.execute(deadletters.DEADLETTER_SUMMARY_SQL).fetchall())
    assert ours == theirs


def test_stream_reads_match_sql(spark, small_tables):
    from sluice.plans import streams

    for query, sql in ((streams.read_subscription, streams.SUBSCRIPTION_SQL), (streams.read_topic, streams.TOPIC_FROM_START_SQL)):
        ours = sorted(r.message_id for r in query(spark, small_tables).collect())
        theirs = sorted(r[0] for r in duck(small_tables, sql, ["inbound_messages"]))
        assert ours == theirs


def test_sinks_match_sql(spark, small_tables):
    from sluice.plans import streams

    ours = sorted((r.errorMessage or "", r.stacktrace or "") for r in streams.load_with_declared_schema(spark, small_tables).collect())
    theirs = sorted((r[4] or "", r[5] or "") for r in duck(small_tables, streams.LOADED_DEADLETTERS_SQL, ["error_records"]))
    assert ours == theirs
    ours = sorted(tuple(r) for r in streams.write_table(spark, small_tables).collect())
    theirs = sorted(tuple(r) for r in duck(small_tables, streams.DISPOSITION_MATRIX_SQL, ["account_rows"]))
    assert ours == theirs
