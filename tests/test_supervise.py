"""Jobs under supervision: what is retried, what stops them, and what their counters say."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from sluice.plans import streams, supervised
from sluice.streaming.supervise import COMPLETED, STOPPED, is_transient


def contents(run):
    errors = run.warehouse.read(f"{streams.ACCOUNTS_TABLE}_error_records")
    return sorted(map(str, streams.appended_accounts(run).collect())), sorted(map(str, errors.collect()))


def test_faults(spark, small_tables):
    runs, ends = {}, {}
    for fault in (supervised.NONE, supervised.TRANSIENT, supervised.PERMANENT):
        runs[fault] = streams.new_run(spark, small_tables)
        ends[fault] = supervised.run_with_fault(runs[fault], fault)
    quiet, counts = ends[supervised.NONE]
    retried, counts_again = ends[supervised.TRANSIENT]
    stopped, counts_stopped = ends[supervised.PERMANENT]
    assert (quiet.status, quiet.retries) == (COMPLETED, 0) and (retried.status, retried.retries) == (COMPLETED, 1)
    rows, errors = contents(runs[supervised.NONE])
    assert contents(runs[supervised.TRANSIENT]) == (rows, errors)
    assert (counts.loaded, counts.failed) == (counts_again.loaded, counts_again.failed) == (len(rows), len(errors))
    topic = runs[supervised.NONE].inputs.job(streams.LIVE_JOB)["input_topic"]
    assert counts.read == runs[supervised.NONE].inputs.topic_messages(topic).count()
    assert (stopped.status, stopped.retries, counts_stopped.read) == (STOPPED, 0, 0)
    assert isinstance(stopped.error, AnalysisException)


def test_errors_are_told_apart(spark, tmp_path):
    assert is_transient(ConnectionResetError()) and is_transient(TimeoutError())
    assert not is_transient(ValueError()) and not is_transient(PermissionError())
    with pytest.raises(Exception) as missing:
        spark.read.parquet(f"{tmp_path}/missing")
    assert not is_transient(missing.value)
    io = spark.sparkContext._jvm.java.io
    wrapped = spark.sparkContext._jvm.java.lang.RuntimeException("write failed", io.IOException("timed out"))
    assert is_transient(Py4JJavaError("made up for the test", wrapped))
    assert not is_transient(Py4JJavaError("made up for the test", io.FileNotFoundException("gone")))
