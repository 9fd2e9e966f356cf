"""Input tables of the ingest service and the job configuration derived from them.

``Inputs`` reads the service's Parquet tables from one folder: the message
feed (``inbound_messages``), the current accounts table (``account_rows``),
error logs, an existing dead-letter table, the job configurations
(``ingest_jobs``) and the declared table schemas (``table_schemas``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.declared_schema import DeclaredSchema, load_declared_schema
from sluice.operators.schema_check import RecordCheck
from sluice.session import configure_session

# Session setting: how many tasks parse the message feed.  Unset, the feed keeps the splits of its files, which
# suits large feeds; set it where a feed comes in fewer row groups than there are cores.
FEED_PARTITIONS = "spark.sluice.feedPartitions"

ACCOUNTS_TOPIC_SUFFIX = "/topics/account-updates"
READINGS_TOPIC_SUFFIX = "/topics/sensor-readings"
NOTES_TOPIC_SUFFIX = "/topics/sample-notes"


class Inputs:
    """The service's tables in one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")
        self._declared: dict[str, DeclaredSchema] = {}

    def table(self, name: str) -> DataFrame:
        """A service table, in the splits that Spark's file settings give it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def messages(self) -> DataFrame:
        """The message feed, dealt evenly over ``FEED_PARTITIONS`` tasks if that is set."""
        messages = self.table("inbound_messages")
        partitions = self.spark.conf.get(FEED_PARTITIONS, None)
        return messages.repartition(int(partitions)) if partitions else messages

    @property
    def accounts(self) -> DataFrame:
        return self.table("account_rows")

    @property
    def jobs(self) -> DataFrame:
        return self.table("ingest_jobs")

    @property
    def schemas(self) -> DataFrame:
        return self.table("table_schemas")

    @cached_property
    def job_rows(self) -> dict[str, dict]:
        """Job configurations by name (a small configuration table)."""
        return {r["job_name"]: r.asDict() for r in self.jobs.collect()}

    def job(self, name: str) -> dict:
        return self.job_rows[name]

    def schema(self, table_spec: str) -> DeclaredSchema:
        if table_spec not in self._declared:
            self._declared[table_spec] = load_declared_schema(self.schemas, table_spec)
        return self._declared[table_spec]

    def check(self, table_spec: str) -> RecordCheck:
        return RecordCheck.for_schema(self.schema(table_spec))

    def topic_tables(self) -> dict[str, str]:
        """Output table of each input topic, from the job configurations."""
        out: dict[str, str] = {}
        for job in self.job_rows.values():
            topic, table = job.get("input_topic"), job.get("output_table_spec")
            if topic and table:
                out.setdefault(topic, table)
        return out

    def topic_checks(self) -> dict[str, RecordCheck]:
        """One record check per topic, against its output table's declared schema."""
        return {topic: self.check(table) for topic, table in self.topic_tables().items()}

    def topic_named(self, suffix: str) -> str:
        for topic in self.topic_tables():
            if topic.endswith(suffix):
                return topic
        raise KeyError(f"no configured topic ends in {suffix}")

    def topic_messages(self, topic: str) -> DataFrame:
        return self.messages.where(F.col("topic") == F.lit(topic))
