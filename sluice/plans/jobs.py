"""Job configurations: validate every job before it starts.

Validation runs as column expressions over the configuration table, so a
fleet of job definitions is checked in one pass.  A job with an error must not
start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.inputs import Inputs
from sluice.sinks.tables import CREATE_DISPOSITIONS, DEADLETTER_SUFFIX, PARTITION_TYPES, WRITE_DISPOSITIONS

# First failing rule wins, in this order.
JOB_ERRORS = (
    "missing_source",
    "missing_output",
    "unknown_write_disposition",
    "unknown_create_disposition",
    "unknown_partition_type",
    "empty_deadletter_table",
)


# The same validation as plain SQL over the configuration table.
VALIDATE_JOBS_SQL = """
SELECT job_name, source_kind, source, output_table, deadletter_table,
  CASE
    WHEN coalesce(source, '') = '' THEN 'missing_source'
    WHEN coalesce(output_table, '') = '' THEN 'missing_output'
    WHEN write_disposition IS NULL OR write_disposition NOT IN ('WRITE_APPEND', 'WRITE_TRUNCATE', 'WRITE_EMPTY')
      THEN 'unknown_write_disposition'
    WHEN create_disposition IS NULL OR create_disposition NOT IN ('CREATE_IF_NEEDED', 'CREATE_NEVER')
      THEN 'unknown_create_disposition'
    WHEN partition_type IS NULL OR partition_type NOT IN ('None', 'Time') THEN 'unknown_partition_type'
    WHEN deadletter_table = '' THEN 'empty_deadletter_table'
  END AS error
FROM (
  SELECT job_name, write_disposition, create_disposition, partition_type,
    CASE WHEN coalesce(query, '') <> '' THEN 'query'
         WHEN coalesce(input_table_spec, '') <> '' THEN 'table'
         WHEN use_subscription THEN 'subscription' ELSE 'topic' END AS source_kind,
    CASE WHEN coalesce(query, '') <> '' THEN query
         WHEN coalesce(input_table_spec, '') <> '' THEN input_table_spec
         WHEN use_subscription THEN input_subscription ELSE input_topic END AS source,
    output_table_spec AS output_table,
    coalesce(output_deadletter_table, output_table_spec || '_error_records') AS deadletter_table
  FROM ingest_jobs
) jobs
"""


def _is_set(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """One row per job: chosen source, output, resolved dead-letter table, first error."""
    query, table = F.col("query"), F.col("input_table_spec")
    source_kind = (
        F.when(_is_set(query), F.lit("query"))
        .when(_is_set(table), F.lit("table"))
        .when(F.col("use_subscription"), F.lit("subscription"))
        .otherwise(F.lit("topic"))
    )
    source = (
        F.when(_is_set(query), query)
        .when(_is_set(table), table)
        .when(F.col("use_subscription"), F.col("input_subscription"))
        .otherwise(F.col("input_topic"))
    )
    deadletter = F.when(F.col("output_deadletter_table").isNotNull(), F.col("output_deadletter_table")).otherwise(
        F.concat(F.col("output_table_spec"), F.lit(DEADLETTER_SUFFIX))
    )
    checks = [
        ~_is_set(source),
        ~_is_set(F.col("output_table_spec")),
        ~F.coalesce(F.col("write_disposition").isin(*WRITE_DISPOSITIONS), F.lit(False)),
        ~F.coalesce(F.col("create_disposition").isin(*CREATE_DISPOSITIONS), F.lit(False)),
        ~F.coalesce(F.col("partition_type").isin(*PARTITION_TYPES), F.lit(False)),
        F.coalesce(deadletter == F.lit(""), F.lit(False)),
    ]
    error = None
    for name, failed in zip(JOB_ERRORS, checks):
        error = F.when(failed, F.lit(name)) if error is None else error.when(failed, F.lit(name))
    return jobs.select(
        "job_name",
        source_kind.alias("source_kind"),
        source.alias("source"),
        F.col("output_table_spec").alias("output_table"),
        deadletter.alias("deadletter_table"),
        error.alias("error"),
    )


def validate_job_options(spark: SparkSession, folder: str) -> DataFrame:
    """Every job configuration checked: source, output, dead-letter table, first error."""
    return validate_jobs(Inputs(spark, folder).jobs)
