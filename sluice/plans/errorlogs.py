"""Error-log jobs: decode, encode, write one log file per job and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import envelope as env
from sluice.operators.errorlog import decode_entries, encode_entries
from sluice.plans.inputs import READINGS_TOPIC_SUFFIX, Inputs
from sluice.session import new_run_dir
from sluice.sinks.errorlog import write_error_log as write_log_files

READINGS_JOB = "readings-live"


def _lines(inputs: Inputs) -> DataFrame:
    return inputs.table("error_log_lines")


def decode_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every error-log line decoded into message, stack trace and data, or flagged invalid."""
    return decode_entries(_lines(Inputs(spark, folder)), keep=("log_file", "line_no"))


def encode_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """The valid error-log entries encoded again as one JSON line each."""
    decoded = decode_entries(_lines(Inputs(spark, folder)), keep=("log_file", "line_no"))
    return encode_entries(decoded.where(F.col("valid")), keep=("log_file", "line_no"))


def resolve_error_path(root: str, error_write_path: str) -> str:
    """A job's error path; relative paths live under ``root``."""
    if "://" in error_write_path or error_write_path.startswith("/"):
        return error_write_path.rstrip("/")
    return f"{root.rstrip('/')}/{error_write_path.strip('/')}"


def write_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """The readings job's parse failures written to its error path as one text file, read back."""
    inputs = Inputs(spark, folder)
    job = inputs.job(READINGS_JOB)
    topic = inputs.topic_named(READINGS_TOPIC_SUFFIX)
    failed = env.failures(env.messages_to_records(inputs.topic_messages(topic)))
    entries = failed.select(
        F.col("error_message").alias("message"),
        F.col("stacktrace"),
        F.coalesce(F.col("payload"), F.lit("null")).alias("data"),
    )
    path = resolve_error_path(new_run_dir(spark, "errors"), job["error_write_path"])
    write_log_files(encode_entries(entries), path, shards=1)
    back = decode_entries(spark.read.text(path).withColumnRenamed("value", "line"))
    return back.select("message", "data")


def error_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Valid entries decoded, re-encoded into one file, read back and decoded again."""
    decoded = decode_entries(_lines(Inputs(spark, folder)))
    path = f"{new_run_dir(spark, 'errors')}/roundtrip"
    write_log_files(encode_entries(decoded.where(F.col("valid"))), path, shards=1)
    back = decode_entries(spark.read.text(path).withColumnRenamed("value", "line"))
    return back.where(F.col("valid")).select("message", "stacktrace", "data")

